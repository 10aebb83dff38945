"""Structured Streaming jobs: the post topic, the feed directory and the like stream.

Stateful steps keep their state in Spark's state store (checkpointed), and
tables are written per micro-batch into ``epoch=N`` partitions that a
replayed micro-batch overwrites, so a restart from the checkpoint neither
loses nor duplicates rows.
"""
