"""Runnable jobs: each takes ``(spark, root)`` where ``root`` is the folder of the
raw tables, reads what it needs and returns the result DataFrame.

Where a job's result can be stated in SQL, its module carries that SQL as a
constant named ``<JOB>_SQL`` (DuckDB dialect, over views named like the raw
tables); the tests run both and compare.
"""
