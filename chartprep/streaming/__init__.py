"""Streaming jobs built from the same operators as the batch jobs.

Each job takes streaming DataFrames and an output table path, and returns the query or queries it started. By default
it processes all available data and stops, which suits scheduled runs; pass ``every="1 minute"`` to keep it running.
Checkpoints are stored with the table, so a restarted job resumes without losing or duplicating rows. Late data is never
dropped.
"""
