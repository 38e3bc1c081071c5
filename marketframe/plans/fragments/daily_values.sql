daily_values AS (
    SELECT scenario_id, traded.trade_date, count(share) AS positions,
           if(count(share) > 0, traded.daily_limit, 0) AS invested,
           coalesce(sum(traded.daily_limit * proceeds), 0) AS gross_value,
           coalesce(sum(traded.daily_limit * unfilled), 0) AS unfilled_amount
    FROM windows traded
    SEMI JOIN (SELECT scenario_id, recency + (SELECT step FROM rule) AS recency FROM windows) USING (scenario_id, recency)
    LEFT JOIN trades ON trades.trade_date = traded.trade_date
    GROUP BY scenario_id, traded.trade_date, traded.daily_limit
)
