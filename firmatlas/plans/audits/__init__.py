"""Data quality audits of the loaded dumps: key uniqueness, referential integrity, field values and row sizes."""
