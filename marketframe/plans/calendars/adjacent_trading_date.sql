WITH ${valid_bars},
${calendar}
SELECT next_date AS signal_date, trade_date FROM calendar WHERE recency BETWEEN 1 AND 999
