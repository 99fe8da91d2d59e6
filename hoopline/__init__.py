"""Box-score warehouse jobs on Spark: cleaning, validation, publishing, statistics and streaming."""
