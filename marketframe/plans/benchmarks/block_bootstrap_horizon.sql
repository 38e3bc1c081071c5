WITH ${prices},
days AS (
    SELECT row_number() OVER (ORDER BY trade_date) - 1 AS day_no, avg(growth) AS growth
    FROM prices WHERE growth IS NOT NULL GROUP BY trade_date
),
blocks AS (
    SELECT day_no, product(growth) OVER run AS growth FROM days
    WINDOW run AS (ORDER BY day_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) QUALIFY count(*) OVER run = 5
),
starts AS (
    SELECT trial, block, ('0x' || md5('42|' || trial || '|' || block)[:8])::BIGINT % (SELECT max(day_no) + 1 FROM blocks) AS day_no
    FROM (SELECT range AS trial, unnest(range(50)) AS block FROM range(100000))
),
outcomes AS (
    SELECT unnest([5, 20, 250]) AS horizon_days,
           unnest([product(growth) FILTER (block < 1), product(growth) FILTER (block < 4), product(growth)]) AS value
    FROM starts JOIN blocks USING (day_no) GROUP BY trial
)
SELECT horizon_days, avg(value) AS mean_growth, ${report_percentiles},
       quantile_cont(value, 0.01) AS p01
FROM outcomes GROUP BY horizon_days
