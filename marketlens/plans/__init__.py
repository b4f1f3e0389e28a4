"""Named reports and jobs.

Every public job takes ``(spark, data_dir)`` -- a SparkSession and the folder
holding the marketplace tables -- and returns a lazy DataFrame.  Where a
job's result is fully determined, its module also holds reference SQL (for
DuckDB, over the same tables registered as views) that the tests compare it
with.
"""
