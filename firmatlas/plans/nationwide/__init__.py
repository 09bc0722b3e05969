"""Nationwide pipeline stages and the cleaned tables used by downstream analyses."""
