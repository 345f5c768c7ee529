"""Data quality checks for issues that would fail a load or silently distort the marts."""
