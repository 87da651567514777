"""Structured Streaming jobs over the fetched-pages table.

Fetch runs append files to a fetched-pages folder; these jobs read it as a
file stream with a durable checkpoint, so a restart continues after the
last committed batch. Each micro-batch runs the same DataFrame code as the
batch jobs through ``foreachBatch``, and every write it makes is safe to
repeat, since a batch may be replayed after a failure.
"""
