WITH ${valid_bars},
${calendar}
SELECT scenario_id, trade_date, recency,
       lag(trade_date) OVER own AS previous_date, lead(trade_date) OVER own AS next_date, bar_count
FROM scenarios JOIN calendar ON recency < trading_window
WINDOW own AS (PARTITION BY scenario_id ORDER BY trade_date)
