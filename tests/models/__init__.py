"""Tests for model fitting, tuning, inference and explanation."""
