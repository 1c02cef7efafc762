"""Column expressions for numbers, money and time."""
