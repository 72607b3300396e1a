"""Row-level expressions that use only Spark's built-in functions.

Functions ending in `_sql` take and return SQL strings. These can be embedded in table specs and SQL
functions, and let a wide projection be built in one JVM call instead of hundreds.
"""
