"""Models that infer information missing from the registry."""
