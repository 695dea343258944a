"""Structured Streaming jobs: tape files as they land and the servicer payment feed.

Sinks are `foreachBatch` writers that put each micro-batch in its own
`_batch=<id>` folder with overwrite, so a batch replayed after a restart
replaces its own output: together with the checkpointed source offsets, every
row is written exactly once.
"""
