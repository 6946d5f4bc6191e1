"""Structured Streaming versions of the jobs.

Streams never drop rows for lateness: there is no watermark, so every row
counts however late its timestamps are. Repeats are removed across batches
with streaming state, progress lives in each query's checkpoint folder, and
every sink is either exactly-once (the file sink) or an idempotent upsert
committed as a new table version, so a restart neither loses nor repeats
rows.
"""
