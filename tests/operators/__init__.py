"""Operator tests, each using its own small dataset."""
