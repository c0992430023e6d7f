"""Jobs and named queries, organized by domain.

A job (``run_*``) takes input and output paths. A named query takes ``(spark, data_dir)``, where
``data_dir`` holds one ``<table>.parquet`` per table, and returns a DataFrame. The ``*_sql`` modules provide
reference implementations in DuckDB SQL, independent of the Spark code, for the tests to compare against.
"""
