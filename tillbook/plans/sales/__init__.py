"""Sales broken down by category, payment method, discount and location."""
