"""Data mining: customer entity resolution and market basket analysis."""
