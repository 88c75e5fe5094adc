"""Column expressions for IDs, text, numbers, dates and age segments."""
