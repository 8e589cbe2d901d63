"""Query and job entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per declared table. Jobs and streams run through this package
write to a new directory under ``spark.checkpoint.dir``; call them directly to set the output path.

Queries that can be expressed in plain SQL have a matching ``<NAME>_SQL`` constant in DuckDB's dialect.
This reference SQL is not tuned for scale: it documents the result, and the tests compare against it.
"""
