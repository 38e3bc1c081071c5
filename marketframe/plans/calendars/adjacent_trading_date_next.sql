WITH ${valid_bars},
${calendar}
SELECT trade_date AS signal_date, next_date AS trade_date FROM calendar WHERE recency BETWEEN 1 AND 999
