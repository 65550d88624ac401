"""Column expressions: text readings, calendar labels and exact rounding."""
