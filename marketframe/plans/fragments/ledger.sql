rule AS (SELECT -1 AS step),
${trades},
ledger AS (
    SELECT trade_date, if(count(share) > 0, 35, 0)::DOUBLE AS invested, coalesce(sum(35 * proceeds), 0) AS gross_value
    FROM calendar LEFT JOIN trades USING (trade_date)
    WHERE previous_date IS NOT NULL GROUP BY trade_date
)
