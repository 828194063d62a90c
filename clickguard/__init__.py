"""clickguard: clickstream blacklist filtering, abuse detection and product attention on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms that work the same on
tables and on Structured Streaming DataFrames, plus the streaming jobs built from them:

* ``functions``  column expressions (field splitting, strict number checks, JSON messages)
* ``sources``    readers for tables, line streams, message topics and blacklists
* ``operators``  parsing, blacklist joins, visit rates, word counts, attention scoring
* ``streaming``  stream jobs, the per-product state function and idempotent sinks
* ``plans``      named queries of ``(spark, folder)`` over a folder of Parquet tables
"""

__version__ = "0.1.0"
