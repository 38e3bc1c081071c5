"""Return and risk queries for symbols, industries and user portfolios."""
