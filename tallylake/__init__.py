"""Tallylake: a Bronze, Silver and Gold data lake for mobile-money transactions, built on PySpark."""

__version__ = "0.2.0"
