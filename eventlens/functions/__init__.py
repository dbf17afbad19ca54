"""Column expressions: calendar parts and CSV field checks."""
