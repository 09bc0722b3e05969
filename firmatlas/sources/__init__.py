"""Readers for the registry tables, raw dump files, archives and user-supplied lists."""
