"""Jobs for a user-maintained list of establishments. ``listed`` is its path and defaults to the prospects table."""
