SELECT bar_id, symbol, trade_date, open_price, adj_close
FROM daily_bars WHERE trade_date > '2020-01-02' AND trade_date < '2024-04-15'
