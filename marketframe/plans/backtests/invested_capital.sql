WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${backtests}
SELECT scenario_id, active_days, invested FROM backtests
