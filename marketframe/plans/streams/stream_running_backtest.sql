WITH ${winners},
bars AS (FROM live_bars),
${ledger}
SELECT *, sum(invested) OVER (ORDER BY trade_date) AS total_invested,
       sum(gross_value) OVER (ORDER BY trade_date) AS total_gross_value
FROM ledger
