${trades},
windows AS (SELECT * FROM scenarios JOIN calendar ON recency < trading_window),
backtests AS (
    SELECT scenario_id, period_start, period_end,
           count(DISTINCT signal_date) AS active_days,
           count(DISTINCT signal_date) * daily_limit AS invested,
           coalesce(sum(daily_limit * proceeds), 0) AS gross_value,
           coalesce(sum(daily_limit * unfilled), 0) AS unfilled_amount
    FROM (
        SELECT scenario_id, daily_limit, trading_window, min(trade_date) AS period_start, max(trade_date) AS period_end
        FROM windows GROUP BY ALL
    )
    LEFT JOIN trades ON recency < trading_window
    GROUP BY scenario_id, daily_limit, period_start, period_end
),
equal_values AS (
    SELECT scenario_id, trade_date, invested AS capital, bar_count, invested * mean_factor AS value
    FROM windows JOIN backtests USING (scenario_id)
)
