"""Column-level building blocks: exact rounding, bands, text and CSV parsing."""
