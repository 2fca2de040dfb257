"""Load extracts into staging tables."""
