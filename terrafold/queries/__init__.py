"""Predefined queries over a folder of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write layers, files or reports also accept a new `output_dir` and write each output to a named subfolder,
such as `catalog` or `images`. If it is omitted, outputs go to new folders under `spark.checkpoint.dir`.

A constant ending in `_SQL` is the DuckDB reference implementation of the preceding query, and runs against views
named after the tables. The tests check that both return the same result.
"""

# Modules in this package that define no queries.
HELPER_MODULES = ("inputs", "sql")
