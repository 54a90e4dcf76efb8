"""Structured Streaming jobs: checkpointed state, idempotent per-batch writes."""
