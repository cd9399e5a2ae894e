"""Customer value and retention analysis."""
