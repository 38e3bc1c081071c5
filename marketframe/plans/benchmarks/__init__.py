"""Queries that build benchmarks by resampling trading dates and compare them with the backtest."""
