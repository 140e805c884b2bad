"""Column expressions shared by every query: rounding, exact money sums and rule predicates."""
