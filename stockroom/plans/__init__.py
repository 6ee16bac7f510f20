"""Ready-made jobs: each reads the stored tables from a folder and returns one report.

Every job has the signature ``(spark, folder, **parameters) -> DataFrame``. Where a
report can be stated in SQL, the module also holds that SQL as a constant, written
for DuckDB over the same tables registered as views under their names; the tests
compare each job with it.
"""
