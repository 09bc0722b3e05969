"""Writers for result tables, map documents and tables that are updated incrementally across runs."""
