"""Structured Streaming versions of the batch jobs.

Each ``start_`` function takes streaming DataFrames from any source and a warehouse, which stores
its checkpoint alongside its tables. When restarted on the same warehouse, it resumes without
losing or duplicating rows. With a trigger interval ``every`` (such as ``"1 minute"``) it runs
until stopped; otherwise it processes the available data and terminates.

Payments can arrive weeks late and must still be counted, so by default no job drops rows behind a
watermark. Jobs whose state grows over time accept a ``max_delay`` watermark threshold: they evict
state and drop late rows that are further than that behind the latest event time seen.
"""
