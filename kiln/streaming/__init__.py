"""Structured Streaming versions of the incremental jobs, with checkpoints for restarts."""
