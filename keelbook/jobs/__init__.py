"""Job entry points. Each job takes a SparkSession and a source, and returns its report.

`source` is a directory of Parquet tables. Jobs that write output also take the directory `out`, which defaults
to a new one under `spark.checkpoint.dir`. Rerunning a job with the same `out` resumes it.
"""
