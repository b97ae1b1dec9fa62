"""Tests for the rainledger library."""
