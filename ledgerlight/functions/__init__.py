"""Column expressions that operate on a single line, field or row."""
