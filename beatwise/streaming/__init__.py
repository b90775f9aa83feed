"""Structured Streaming jobs: detection, aggregates, verdict upserts, online training."""
