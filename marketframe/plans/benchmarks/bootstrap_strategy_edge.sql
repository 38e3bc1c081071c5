WITH ${signal_bars},
rule AS (SELECT -1 AS step),
${trades},
resamples AS (SELECT 1000 AS replicates),
${weights},
days AS (
    SELECT trade_date, year(trade_date)::INT AS trade_year, sum(proceeds + unfilled) AS greedy, mean_factor
    FROM trades JOIN calendar USING (trade_date) GROUP BY trade_date, mean_factor
),
intervals AS (
    SELECT trade_year, quantile_cont(edge, 0.025) AS edge_low, quantile_cont(edge, 0.975) AS edge_high
    FROM (
        SELECT trade_year, sum(greedy) / sum(mean_factor) AS edge
        FROM days JOIN draws USING (trade_date) GROUP BY trade_year, replicate
    )
    GROUP BY trade_year
)
SELECT trade_year, count(*) AS active_days, sum(greedy) / sum(mean_factor) AS edge, edge_low, edge_high
FROM days JOIN intervals USING (trade_year) GROUP BY ALL
