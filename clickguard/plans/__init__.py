"""Named queries over a folder of the service's Parquet tables.

Each query is a function of ``(spark, folder)`` returning a DataFrame.  Several modules
also carry reference SQL (DuckDB dialect, over views named after the tables) that states
the same result independently; the test suite compares the two.
"""
