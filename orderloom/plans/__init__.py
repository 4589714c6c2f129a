"""Named queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write tables use a new working directory under ``spark.checkpoint.dir``. To choose the
output directory, call the underlying job directly.

Each query ``x`` is paired with ``X_SQL``, an independent reference implementation in DuckDB SQL
that the tests compare its result against.
"""
