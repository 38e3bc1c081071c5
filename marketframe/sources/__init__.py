"""Readers and writers: input tables, quote and report files, versioned tables and shared scratch space."""
