"""Data quality checks for source data, rows removed by cleaning, and stored tables."""
