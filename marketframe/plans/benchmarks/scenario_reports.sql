WITH ${parsed_store},
bars AS (FROM stored_bars),
rule AS (SELECT 1 AS step),
${comparisons}
SELECT scenario_id, unnest(range(8))::INT AS line_no,
       unnest([
           'Trading period', 'Total investment value', 'Total return of greedy investment',
           'Monte Carlo simulation randomization with the same investment value as greedy simulation',
           '99 percentile return', '75 percentile return', '50 percentile return', '25 percentile return'
       ]) AS label,
       unnest([period_start || ' to ' || period_end]) AS period_text,
       unnest([NULL, invested, gross_value, NULL, p99, p75, p50, p25]) AS amount
FROM comparisons
