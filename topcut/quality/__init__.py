"""Data quality reports for issues that would break a load or distort the ranking."""
