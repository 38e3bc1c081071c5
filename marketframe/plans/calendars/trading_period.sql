WITH ${valid_bars},
${calendar}
SELECT scenario_id, min(trade_date) AS period_start, max(trade_date) AS period_end
FROM scenarios JOIN calendar ON recency < trading_window GROUP BY scenario_id
