"""Predicates, distinct counts and exact ratios, year-over-year columns, and DataFrame building blocks."""
