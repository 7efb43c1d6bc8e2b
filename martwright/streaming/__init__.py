"""Streaming jobs that update stored tables as Parquet files arrive in an inbox folder.

Source data can be arbitrarily late, so no job sets a watermark or drops late rows.
Results are independent of batch size, arrival order and restarts.
"""
