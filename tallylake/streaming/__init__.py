"""Structured Streaming pipeline: ingestion, cleaning, real-time metrics, alerts and scoring.

Every ``start_*`` function takes a ``StreamJob`` and returns its running queries. When restarted with the
same checkpoint directory, a job resumes where it stopped, without losing or duplicating output.
"""
