"""Structured Streaming jobs, their sinks and the per-product attention state."""
