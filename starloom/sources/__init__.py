"""Connectors for operational tables, message brokers and external stores."""
