"""Structured Streaming versions of the incremental jobs.

Every stream runs with a checkpoint location, so a restart resumes where
the last committed micro-batch ended.  Sinks are written per micro-batch
with ``foreachBatch`` into a run partition named after the batch id: a
replayed batch replaces its own partition and never adds rows twice.
"""
