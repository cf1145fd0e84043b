"""The three workloads.

Each has DataFrame transformation modules, `jobs` that run them and publish tables, `queries`
that apply them to a directory of input tables, and `duckdb_sql`, which defines expected results.
"""
