"""Predefined queries over a directory of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
data use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain
SQL, a constant named ``<QUERY>_SQL`` holds the DuckDB equivalent, and the tests compare the two.
"""
