"""Named jobs over the input tables: each takes (spark, data_dir) and returns a DataFrame.

Jobs with an expected-result SQL text keep it beside them as a module constant; it states
the same result for DuckDB over the same tables, registered as views under their names.
"""
