WITH ${parsed_store},
bars AS (FROM stored_bars),
rule AS (SELECT 1 AS step),
${backtests}
SELECT * FROM backtests
