"""Column expressions used by the operators: parsing, text and time helpers."""
