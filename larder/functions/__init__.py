"""Column expressions for cleaning, parsing and computing measures."""
