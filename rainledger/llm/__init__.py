"""Operators that prepare text for training language models.

They build on the library's shared utilities, and nothing else in the library depends on them.
"""
