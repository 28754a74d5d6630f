"""Data quality checks for the source tables."""
