"""Queries that apply the library to a ride service's tables.

Every public function takes a SparkSession and the directory containing the tables as ``<name>.parquet``, and
returns a DataFrame. Jobs write to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL, which the tests compare against.
"""
