"""Per-store baselines for daily sales and ticket size."""
