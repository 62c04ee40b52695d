"""Named jobs over a table folder.

Each job takes ``(spark, tables_dir)`` -- the folder holding
``<table>.parquet`` files -- reads what it needs and returns its result as a
DataFrame.  Jobs that write tables or run streams put their files in a fresh
folder under ``spark.checkpoint.dir`` and return what they wrote, read back.

``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test suite runs them on DuckDB as an independent check.
"""
