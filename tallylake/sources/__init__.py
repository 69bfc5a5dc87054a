"""I/O for tables, CSV files, broker messages, scratch space and job journals."""
