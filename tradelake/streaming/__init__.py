"""Structured Streaming jobs. Each checkpoints to the lake and handles replayed batches idempotently."""
