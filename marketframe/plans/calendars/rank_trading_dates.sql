WITH ${valid_bars},
${calendar}
SELECT trade_date, recency FROM calendar
