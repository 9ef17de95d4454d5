"""Column expressions for scoring rules, text, dates and URLs."""
