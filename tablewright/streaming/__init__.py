"""Structured Streaming loads that apply micro-batches exactly once.

Each stream writes through ``foreachBatch`` into a table kept by the
library.  The micro-batch id is the run key of the write, so a micro-batch
that Spark replays after a failure (its output written, its progress not
yet checkpointed) is recognised and skipped: together with the stream's
checkpoint this gives exactly-once results across restarts.
"""
