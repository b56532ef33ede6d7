"""Keyword lists and Column expressions for the text rules."""
