"""Structured Streaming jobs over folders where new Parquet files arrive.

Every job checkpoints its progress and state, so a stopped job resumes
where it left off. Results go to changelog tables written by
``foreachBatch``: each micro-batch writes under its own batch number (see
:mod:`driftwood.streaming.changelog`), so a batch replayed after a failure
never counts twice.
"""
