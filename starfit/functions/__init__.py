"""Column expressions for text parsing, release years, date arithmetic and error metrics."""
