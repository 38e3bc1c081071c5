"""Queries that fit models or compute sketch-based approximations."""
