"""Reusable DataFrame transformations, independent of where tables are read from or written to."""
