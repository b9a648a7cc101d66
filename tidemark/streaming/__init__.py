"""Structured Streaming versions of the sync jobs.

Each stream reads a landed log with the file source and applies every
micro-batch with ``foreachBatch``: the batch job runs against the table
version the previous batch committed and writes a new version under its own
batch id, so a replayed batch overwrites only itself and a restart resumes
from the checkpoint without losing or repeating a file.
"""
