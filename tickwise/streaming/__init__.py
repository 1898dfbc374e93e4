"""Structured Streaming jobs that keep stored tables current as files arrive.

Each job reads its source as a file stream and merges every micro-batch into
keyed tables with ``foreachBatch``.  Merges are idempotent upserts, so a batch
replayed after a failure or restart changes nothing, and the checkpoint
records progress so that a restart resumes where the last run stopped.
"""
