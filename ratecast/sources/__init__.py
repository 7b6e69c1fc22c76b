"""Input table definitions and readers for the publishers' data formats."""
