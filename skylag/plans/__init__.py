"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The ``*_sql`` modules contain independent DuckDB SQL reference implementations of the
corresponding query modules. The tests compare their results with Spark's.
"""
