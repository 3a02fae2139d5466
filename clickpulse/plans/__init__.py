"""Named jobs over a folder of shop tables.

Every job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding ``<table>.parquet``.  Where a job's result can be stated in
plain SQL, the SQL sits beside it as a constant named after what it computes;
the test-suite runs it in DuckDB over the same tables and compares.
"""
