"""Structured Streaming jobs that keep keyed tables current from arriving files, with
checkpoints and replay-safe ``foreachBatch`` upserts."""
