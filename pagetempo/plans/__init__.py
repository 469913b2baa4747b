"""Batch jobs and reports.

Each is available as a function over DataFrames and tables, for use in your own jobs, and as a named query that takes
`(spark, data_dir)` and runs on one site's tables. Where the result can be expressed in SQL, a `.sql` file named
after the query provides a DuckDB reference implementation, and the tests check that the results match.
"""
