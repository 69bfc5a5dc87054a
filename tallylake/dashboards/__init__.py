"""Fraud dashboard tables: indicators, rankings and the account snapshot."""
