"""Named jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the landed and stored tables as
``<name>.parquet``.  Jobs that keep state (loads, archives, audit tables)
write it under the session's ``spark.checkpoint.dir``.  Where a job's result
can be stated in SQL, a module constant ending in ``_SQL`` states it over
views named like the tables; the tests compare the two.
"""
