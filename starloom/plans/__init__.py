"""Query plans that derive the fact and dimension tables from the sources. Nothing is written."""
