"""Readers and writers for extracts, datasets, models, reports and exports."""
