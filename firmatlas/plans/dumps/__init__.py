"""Ingestion of the monthly dumps: extracting, validating and loading their files."""
