"""Named queries that run the library's jobs with default parameters on a source table directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a query is
expressible in SQL, ``<NAME>_SQL`` holds the DuckDB equivalent, and tests compare the two results.
"""
