"""Spark jobs for weather observation feeds and multi-site order and inventory processing."""

__version__ = "0.1.0"
