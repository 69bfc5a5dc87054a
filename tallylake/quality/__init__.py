"""Data quality checks and audits for the raw records, Silver and the warehouse."""
