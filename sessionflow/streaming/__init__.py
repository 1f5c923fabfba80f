"""Structured Streaming jobs over landed files.

Every sink is a ``foreachBatch`` writer that replaces the folder of its own
batch id (``batch_id=<n>``), so a batch replayed after a failure overwrites
its earlier attempt instead of adding rows: with the source checkpoint this
gives exactly-once results across stops and restarts.  State that a batch
needs (the greatest event time seen, the event ids already kept) is read
from the outputs of earlier batch ids only, so a replay sees the same state
as the first attempt.
"""
