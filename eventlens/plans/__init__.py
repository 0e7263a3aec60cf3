"""Jobs: each reads the tables of a folder and returns one result DataFrame.

A job binds operators to stored tables. Where a result can be stated in SQL,
the job's module carries that SQL as a constant next to the job; the tests
run it in DuckDB over the same files and compare.
"""
