"""Column expressions shared by the operators: JSON truthiness, number parsing, baskets."""
