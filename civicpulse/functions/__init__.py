"""Column expressions: dates and weeks, text, and numbers."""
