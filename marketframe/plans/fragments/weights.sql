-- Needs calendar and resamples(replicates).
weights AS (
    SELECT replicate::INT AS replicate, trade_date, len(list_filter(limits, lambda bound: bound <= drawn)) AS weight
    FROM (
        SELECT *, ('0x' || md5('42|' || replicate || '|' || trade_date)[:8])::BIGINT AS drawn,
               (SELECT list(bound) FROM (
                    SELECT floor(pow(2, 32) * sum(exp(-1) / factorial(k::INT)) OVER (ORDER BY k)) AS bound
                    FROM range(12) AS counts(k))) AS limits
        FROM (SELECT trade_date, unnest(range((SELECT replicates FROM resamples))) AS replicate FROM calendar)
    )
),
draws AS (SELECT replicate, trade_date, unnest(range(weight)) AS copy_no FROM weights)
