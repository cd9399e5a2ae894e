"""Table schemas, and readers and writers for loading and persisting data."""
