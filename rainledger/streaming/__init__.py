"""Structured Streaming jobs. Each resumes from its checkpoint and applies batches exactly once."""
