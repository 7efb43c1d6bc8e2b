"""Data quality checks on the raw tables, and fixes for issues that would distort the model."""
