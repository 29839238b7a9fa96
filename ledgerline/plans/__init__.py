"""Named queries and batch jobs.

Each query function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` (one
``<table>.parquet`` per table) and returns a DataFrame without running it.  The batch jobs in
:mod:`ledgerline.plans.jobs` take source and target stores instead and write their results.
"""
