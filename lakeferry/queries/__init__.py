"""Predefined jobs and reports over a dataset folder; each takes ``(spark, data_dir)``.

Jobs write to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent
reference queries in DuckDB SQL, and the tests compare the results.
"""
