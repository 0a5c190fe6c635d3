"""Sources and sinks: Parquet tables, the fact store, directories and xlsx workbooks."""
