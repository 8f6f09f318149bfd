"""Batch jobs over the personnel store.

Every job takes ``(spark, source)``, where ``source`` is a directory that ``Store`` can open, and returns a
DataFrame. A job that modifies data also takes ``target``, the store to publish the updated tables to,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
