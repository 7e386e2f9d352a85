"""clicklens: clickstream, web-log and word-feed analytics on Spark DataFrames.

The package is organised by what the code does:

* ``sources``   - parsing raw logs into typed tables, files, JDBC, catalog and cell stores
* ``functions`` - column expressions (Java-style splitting, share remarks, user functions)
* ``operators`` - reusable DataFrame operators (positions, keyed aggregates, top-k, layouts)
* ``plans``     - the reports and jobs, each as a function of DataFrames plus a
                  ``*_job(spark, tables_dir)`` entry that reads the Parquet tables
* ``streaming`` - Structured Streaming versions of the word and action counts
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
