"""Structured Streaming jobs that keep tables current as vendor lines and bar updates arrive.

By default, late rows are never dropped, and results do not depend on redeliveries, arrival order or batch boundaries.
"""
