WITH ${valid_bars}
SELECT DISTINCT trade_date FROM bars ORDER BY trade_date DESC LIMIT 1000
