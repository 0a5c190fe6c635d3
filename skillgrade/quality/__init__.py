"""Data quality checks for input errors that scoring silently ignores."""
