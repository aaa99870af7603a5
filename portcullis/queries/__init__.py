"""Predefined jobs that run against a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that skip
completed days take ``force``: ``True`` to recompute every day, or a list of days to recompute.
"""
