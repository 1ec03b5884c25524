"""A retail sales warehouse on PySpark: star-schema loads, CDC streams, audits and reports."""

__version__ = "0.1.0"
