"""CSV feed ingestion, validation, merging, export and generation."""
