"""Batch jobs.

A job is a function ``job(spark, data_dir)`` that reads the raw tables in ``data_dir`` and returns a
DataFrame. Jobs that write tables also take an ``output_dir``, which defaults to a new directory
under the cluster's checkpoint directory.
"""
