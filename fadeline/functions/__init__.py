"""Column expressions for numbers, units, timestamps, paths and vectors."""
