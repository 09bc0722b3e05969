"""The five pipeline stages that turn the dumps into a map of selected cities, run individually or end to end."""
