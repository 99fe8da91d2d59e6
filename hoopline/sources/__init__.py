"""Sources and sinks: raw Parquet and CSV inputs, literal tables, the publishing namespace, JDBC."""
