"""Structured Streaming jobs: landed tables read as streams, kept tables updated per batch.

Every job runs with a checkpoint location; a restart resumes from it. Sinks are made
idempotent per micro-batch (the same batch replayed after a failure writes the same
result), which with the checkpoint gives exactly-once tables.
"""
