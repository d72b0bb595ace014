"""Data quality checks for invalid, missing and duplicate incident data."""
