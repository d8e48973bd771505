"""Structured Streaming jobs. Their final output is independent of input batching, ordering and restarts."""
