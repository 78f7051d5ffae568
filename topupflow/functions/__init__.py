"""Column expressions for parsing and validating record fields."""
