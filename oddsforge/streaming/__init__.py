"""Structured Streaming versions of the incremental jobs.

Every stream keeps a checkpoint, so a restart resumes after the last
committed micro-batch; every sink writes a micro-batch's output under its
batch id with overwrite semantics, so a micro-batch replayed after a failure
rewrites the same files instead of adding rows.  Streams are run with
``trigger(availableNow=True)``: process everything available, then stop.
"""
