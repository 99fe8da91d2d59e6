"""Structured Streaming jobs over the raw feeds, with exactly-once sinks."""
