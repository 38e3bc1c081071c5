WITH ${prices},
${members},
losses AS (
    SELECT portfolio_id, fund * (1 - avg(growth)) AS loss,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC) AS place,
           count(*) OVER (PARTITION BY portfolio_id) AS trading_days
    FROM members JOIN prices USING (symbol)
    WHERE trade_date > start_date AND trade_date < end_date AND growth IS NOT NULL AND isfinite(fund) AND fund > 0
    GROUP BY portfolio_id, trade_date, fund
)
SELECT portfolio_id, trading_days, quantile_cont(loss, 0.95) AS var_95, quantile_cont(loss, 0.99) AS var_99,
       avg(loss) FILTER (place <= ceil(trading_days / 20)) AS shortfall_95, max(loss) AS worst_loss
FROM losses WHERE trading_days >= 20 GROUP BY portfolio_id, trading_days
