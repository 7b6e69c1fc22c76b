"""Data models, defined as DataFrame transformations. Jobs decide where the results are stored."""
