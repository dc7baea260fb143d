"""Tests for reading and writing extracts, datasets, models, reports and exports."""
