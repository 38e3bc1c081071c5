WITH ${valid_bars},
${ledger},
runs AS (
    SELECT newest.trade_date AS period_end, oldest.trade_date AS period_start,
           sum(invested) / 3.5 AS invested, sum(gross_value) / 3.5 AS gross_value
    FROM calendar newest JOIN calendar oldest ON oldest.recency = newest.recency + 399
    JOIN ledger ON ledger.trade_date > oldest.trade_date AND ledger.trade_date <= newest.trade_date
    GROUP BY ALL
)
SELECT period_end, period_start, invested, gross_value, ${report_percentiles}
FROM (SELECT *, invested * mean_factor AS value FROM runs JOIN calendar ON trade_date BETWEEN period_start AND period_end)
GROUP BY ALL
