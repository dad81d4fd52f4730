"""Structured Streaming jobs with restartable state and idempotent sinks.

Every job reads Parquet files as they land in a folder, keeps its progress (and any aggregation
state) in a checkpoint folder, and writes each micro-batch into a folder named by its batch id,
once: a batch replayed after a failure finds its committed output and writes nothing, so a
restart from the checkpoint neither loses nor doubles rows.
"""
