"""Column expressions for UTC dates, string parsing and CSV fields."""
