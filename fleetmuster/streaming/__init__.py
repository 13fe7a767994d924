"""Structured Streaming jobs. Each incrementally updates a table and resumes from its checkpoint."""
