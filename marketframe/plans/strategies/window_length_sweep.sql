WITH ${valid_bars},
${ledger}
SELECT recency + 1 AS trading_window, calendar.trade_date AS period_start, count(*) FILTER (invested > 0) AS active_days,
       coalesce(sum(invested), 0) AS invested, coalesce(sum(gross_value), 0) AS gross_value
FROM calendar LEFT JOIN ledger ON ledger.trade_date > calendar.trade_date
GROUP BY recency, calendar.trade_date
