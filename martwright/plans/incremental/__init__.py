"""Incremental jobs that update stored tables from batch loads and change feeds.

Each job creates its tables on the first run and merges into them on later runs. Batch writes are
atomic and idempotent, so an interrupted job can simply be rerun. The input can be the full feed or
only the changes since the last run; processing cost scales with the input size.
"""
