"""Sources and sinks: Parquet tables, JSON event messages, keyed message sinks."""
