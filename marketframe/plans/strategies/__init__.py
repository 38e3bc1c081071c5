"""Queries for greedy strategy variants and performance attribution."""
