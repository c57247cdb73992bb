"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A query binds a plan, model or job to the raw tables. Queries that write data also take an
``output`` location, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
