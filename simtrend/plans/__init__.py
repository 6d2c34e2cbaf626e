"""Ready-to-run jobs over the named tables of one folder.

Each job takes ``(spark, folder)`` (plus optional parameters), reads the
tables it needs from ``folder`` and returns a lazy DataFrame. Beside a job
whose result can be stated in SQL sits that SQL, used by the tests as an
independent check on DuckDB.
"""
