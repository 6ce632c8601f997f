"""Jobs: each reads stored tables from a folder, runs operators, and returns a DataFrame.

A job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``. Jobs that write tables, topics or reports place them in a
fresh run folder under ``spark.checkpoint.dir``.
"""
