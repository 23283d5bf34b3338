"""Built-in jobs on a snapshot directory, each a function ``(spark, data_dir) -> DataFrame``.

Jobs never modify the snapshot. Jobs that write use a copy in a new directory under
``spark.checkpoint.dir``. Most jobs have an accompanying ``.sql`` file with the equivalent DuckDB
query; see `windvane.plans.statements`.
"""
