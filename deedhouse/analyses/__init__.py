"""Reports on the property market."""
