"""Ready-made jobs over the warehouse tables.

Every job is a function ``(spark, base_dir, ...) -> DataFrame`` that reads the
tables under ``base_dir``.
"""
