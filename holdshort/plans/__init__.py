"""Predefined queries over a directory of flight tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Intermediate tables
are written to a new subdirectory of `spark.checkpoint.dir`. The `<topic>_sql` modules provide
DuckDB SQL reference implementations for validating the results independently.
"""
