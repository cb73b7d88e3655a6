"""Structured Streaming versions of the jobs, and upserts of stored tables."""
