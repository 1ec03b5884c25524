"""Data quality checks for the source tables, fact table and message logs."""
