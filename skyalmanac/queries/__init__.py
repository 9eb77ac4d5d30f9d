"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job write to a new path under ``spark.checkpoint.dir``; the input directory is never modified.
Each module has a ``<module>_sql`` counterpart with the equivalent DuckDB SQL. The tests compare their results.
"""
