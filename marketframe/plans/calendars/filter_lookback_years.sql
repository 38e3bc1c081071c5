SELECT bar_id, symbol, trade_date, open_price, adj_close
FROM daily_bars WHERE trade_date > '2023-02-28' AND trade_date < '2024-02-29'
