"""Sketch-based approximate aggregations, for cases where exact results would shuffle every row."""
