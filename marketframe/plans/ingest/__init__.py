"""Queries that parse vendor feed lines and stored files into validated quotes and typed bars."""
