"""Operators that prepare text for language-model training: scoring, filtering, de-duplication, mixing and packing."""
