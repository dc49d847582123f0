"""Batch jobs.

Each job is a function that takes DataFrames. A matching `run_<job>(spark, data_dir)` runs it on a directory of
input tables. Jobs that write output also take an `out_dir`, which defaults to a new scratch directory.
"""
