WITH ${traded_bars},
moves AS (SELECT symbol, move, avg(move) OVER (PARTITION BY trade_date) AS market FROM bars),
fits AS (
    SELECT symbol, count(*) AS observations, regr_intercept(move, market) AS alpha, regr_slope(move, market) AS beta
    FROM moves GROUP BY symbol HAVING count(*) >= 60 AND min(market) < max(market)
)
SELECT symbol, observations, alpha, beta, sqrt(sum(pow(move - alpha - beta * market, 2)) / (observations - 2)) AS residual_risk
FROM fits JOIN moves USING (symbol) GROUP BY symbol, observations, alpha, beta
