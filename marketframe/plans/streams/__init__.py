"""Queries that replay a recorded table through a streaming job and return its output tables."""
