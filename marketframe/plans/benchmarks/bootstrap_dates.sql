WITH ${valid_bars},
${calendar},
resamples AS (SELECT 100 AS replicates),
${weights}
SELECT replicate, trade_date, weight, mean_factor
FROM weights JOIN calendar USING (trade_date) WHERE weight > 0 AND recency < 1000
