"""Predefined pipelines over a dataset directory: each function takes ``(spark, data_dir)`` and returns a DataFrame.

The dataset is never modified. A plan that runs a job creates a scratch store in the shared directory, seeds it from
the dataset's tables, and returns the job's output from that store.
"""
