"""Sources and sinks: Parquet tables, JSON snapshots, XML files, relational databases and output folders."""
