"""Jobs: the warehouse build, reports, quality checks and the raw-extract stages.

Each job has a DataFrame-level function and a ``*_job(spark, data_dir)`` entry that reads the
stored tables under ``data_dir``.
"""
