"""Tests for the predefined queries, run on full tables."""
