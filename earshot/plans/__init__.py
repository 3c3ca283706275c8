"""Predefined queries over a directory of input tables, each called as ``query(spark, data_dir)``.

Queries that maintain a table write it to scratch storage and return the rows read back from it. Where a result
can be expressed in plain SQL, the equivalent DuckDB statement is defined next to the query and tests compare the two.
"""
