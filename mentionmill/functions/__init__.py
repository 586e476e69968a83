"""Column expressions for dates, text and feed file names."""
