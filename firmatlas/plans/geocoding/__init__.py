"""Jobs that geocode addresses and cache the results across runs."""
