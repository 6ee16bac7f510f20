"""Incremental, restartable jobs: loads of newly arrived files and current-state tables.

Streams read arriving files with Structured Streaming and apply each micro-batch
with ``foreachBatch``. Every batch writes only to folders named after its batch
id, replacing them on a replay, so a stop at any point followed by a restart from
the checkpoint neither loses nor repeats work.
"""
