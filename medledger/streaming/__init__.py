"""Structured Streaming versions of the batch jobs, exactly once across restarts."""
