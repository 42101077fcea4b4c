"""End-to-end jobs, each with the signature ``(spark, data_dir, out_dir=None, **settings)``.

A job reads the input tables in ``data_dir``, writes its output tables to the warehouse in ``out_dir`` (a new
directory under ``spark.checkpoint.dir`` by default) and returns its main result.
Each module has a ``<module>_sql`` counterpart with DuckDB reference queries that the tests compare its jobs against.
"""
