"""Structured Streaming jobs: the batch operators plus a source, watermark, trigger and keyed sink.

Every job writes each micro-batch under its own ``batch_id`` folders through
``foreachBatch``, so a batch replayed after a failure overwrites exactly what
it wrote before; together with the checkpointed offsets this gives
exactly-once results. Micro-batches run every 3 seconds by default.
"""

DEFAULT_TRIGGER = {"processingTime": "3 seconds"}
