"""Job entry points for a directory of Parquet tables: `query(spark, data_dir) -> DataFrame`.

Queries that write tables use a new directory under `spark.checkpoint.dir` and return the data read
back from it. Where a result can be expressed in SQL, the equivalent DuckDB statement is defined
next to the query.
"""
