"""Whole jobs.  Functions named ``*_job`` take ``(spark, folder)`` and return a DataFrame."""
