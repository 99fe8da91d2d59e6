"""Generic DataFrame operators: cleaning, joins, aggregates, checks, graphs and ratings."""
