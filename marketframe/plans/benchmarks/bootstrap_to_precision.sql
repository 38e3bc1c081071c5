WITH ${valid_bars},
${calendar},
resamples AS (SELECT 5000 AS replicates),
${weights},
yields AS (
    SELECT scenario_id, replicate, quantile_cont(mean_factor, 0.25) AS quartile
    FROM (SELECT * FROM scenarios JOIN calendar ON recency < trading_window) JOIN draws USING (trade_date)
    GROUP BY scenario_id, replicate
),
stops AS (
    SELECT scenario_id, stop::INT AS replicates, avg(quartile) AS estimate, stddev_samp(quartile) / sqrt(count(*)) AS error
    FROM yields JOIN range(100, 5001, 100) AS steps(stop) ON replicate < stop GROUP BY scenario_id, stop
)
SELECT scenario_id, replicates, error <= 0.00002 AS converged, estimate, if(error < 1e-12, 0, error) AS std_error
FROM stops WHERE converged OR replicates = 5000
QUALIFY replicates = min(replicates) OVER (PARTITION BY scenario_id)
