"""Streaming jobs. Each incrementally updates its output tables as input files arrive.

Quotes can arrive days late and must still be processed, so no stream uses a watermark. State of
one row per ticker is kept in Spark's state store. State that grows with the feed is kept in tables
partitioned by day, and each micro-batch reads and rewrites only the affected partitions.
Checkpoints are stored alongside the tables, so a job restarted with the same output folder resumes
where it stopped.
"""
