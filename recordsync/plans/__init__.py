"""Runnable jobs.

Each job takes a Spark session and the folder holding the input tables, reads
the tables it needs and returns its result as a DataFrame.  Jobs that must
persist results write under the shared folder named by ``spark.checkpoint.dir``.
Where a job's result can be stated in SQL, the module keeps that SQL next to the
job as a constant; the tests run it on DuckDB and compare.
"""
