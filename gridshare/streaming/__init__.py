"""Structured Streaming jobs: play-by-play upserts and shares kept current as
rows stream in, and feed responses ingested as runs complete.

Each job is a ``foreachBatch`` sink whose writes are idempotent per batch
(dynamic partition overwrite of partitions derived from the batch), and whose
progress is kept in a checkpoint below the shared checkpoint folder, so a
restart neither loses nor double-counts rows.
"""
