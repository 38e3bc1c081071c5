WITH ${valid_bars},
rule AS (SELECT -1 AS step),
${trades}
SELECT CASE grouping(sector, trade_year) WHEN 0 THEN 'sector_year' WHEN 1 THEN 'sector' WHEN 2 THEN 'year' ELSE 'total' END AS grain,
       sector, trade_year, count(*) AS positions, sum(35 * share) AS invested, sum(35 * proceeds) AS gross_value
FROM (SELECT *, year(trade_date)::INT AS trade_year FROM trades LEFT JOIN listings USING (symbol))
GROUP BY CUBE (sector, trade_year) HAVING count(*) > 0
