"""Greedy strategy backtest queries, from daily gainers to per-scenario totals."""
