"""Readers for the input formats, and the stores that the jobs write to."""
