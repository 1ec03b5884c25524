"""Analytical reports over the star schema."""
