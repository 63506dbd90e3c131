"""Structured Streaming pipelines, idempotent micro-batch sinks and keyed state."""
