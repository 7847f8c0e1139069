"""End-to-end jobs. Each job is a function of ``(spark, table_dir)`` returning a DataFrame.

Where a job's result can be stated in SQL, the module holding it also carries that SQL as a
constant named after what it computes; the tests run it in DuckDB over the same Parquet
tables and compare.
"""
