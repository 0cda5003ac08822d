"""Streaming jobs that incrementally update a stored table as files arrive.

Ledger rows are posted weeks late and retried loads can produce duplicates at any time, so a
watermark would silently drop transactions, and without one Spark's state store would grow without
bound. These jobs therefore use no streaming state. Each micro-batch is aggregated by the batch
operators and merged into the job's table, which records the batch ID in the same commit.
"""
