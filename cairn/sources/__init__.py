"""Sources and sinks: Parquet tables, headerless point text, CSV exports."""
