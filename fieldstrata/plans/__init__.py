"""Built-in queries, grouped by subject.

Each is a function of ``(spark, data_dir)`` that reads the input tables under ``data_dir`` and returns a
DataFrame. Queries that persist output write to a new directory under ``spark.checkpoint.dir``. Where a
query can be expressed in SQL, a DuckDB file of the same name is stored alongside it.
"""
