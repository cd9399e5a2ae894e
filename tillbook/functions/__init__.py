"""Column expressions for money, calendar periods and exact statistics."""
