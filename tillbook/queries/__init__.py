"""Predefined queries. Each takes ``(spark, data_dir)`` and returns one DataFrame.

`data_dir` contains the input tables as ``<name>.parquet``; see `tillbook.schemas`. Queries that write
data use a new folder under ``spark.checkpoint.dir`` and never modify their inputs. Monetary amounts
stay exact decimals throughout and are cast to double only in the result.
"""
