"""Predefined jobs that run on a directory of feed tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``job_dir``: pass the
same directory to rerun or resume the job, or omit it to use a new directory under ``spark.checkpoint.dir``.

The ``*_SQL`` constants are DuckDB reference queries that define each job's expected output. They are written for
clarity rather than scale, and the tests validate the jobs against them.
"""
