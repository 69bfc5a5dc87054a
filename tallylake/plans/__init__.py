"""Batch jobs that move data between layers: landing, Bronze, Silver, Gold and the warehouse."""
