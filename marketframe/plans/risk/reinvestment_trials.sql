WITH RECURSIVE ${prices},
${members},
ranked AS MATERIALIZED (
    SELECT symbol, trade_date, adj_close, row_number() OVER (PARTITION BY trade_date ORDER BY symbol) - 1 AS number,
           count(*) OVER (PARTITION BY trade_date) AS choices
    FROM prices
),
held AS (
    SELECT symbol, bought.trade_date AS entry_date, bought.adj_close AS paid, later.trade_date, later.adj_close, later.choices,
           max(later.adj_close) OVER (PARTITION BY symbol, bought.trade_date ORDER BY later.trade_date) AS peak
    FROM ranked bought JOIN ranked later USING (symbol) WHERE later.trade_date >= bought.trade_date
),
triggers AS (
    FROM held QUALIFY adj_close <= 0.9 * paid OR row_number() OVER (PARTITION BY symbol, entry_date, peak ORDER BY trade_date) = 21
),
exits AS MATERIALIZED (FROM triggers QUALIFY trade_date = min(trade_date) OVER (PARTITION BY symbol, entry_date)),
stakes AS (
    SELECT portfolio_id, symbol, end_date, min(trade_date) AS entry_date, arg_min(adj_close, trade_date) AS paid,
           fund / count(*) OVER (PARTITION BY portfolio_id) AS stake
    FROM members JOIN prices USING (symbol)
    WHERE isfinite(fund) AND fund > 0 AND trade_date > start_date AND trade_date < end_date
    GROUP BY portfolio_id, symbol, end_date, fund
),
legs AS (
    SELECT portfolio_id, symbol AS member, end_date, unnest(range(100)) AS trial, 0 AS step, symbol, entry_date, paid, stake FROM stakes
    UNION ALL
    SELECT portfolio_id, member, end_date, trial, step + 1, drawn.symbol, drawn.trade_date, drawn.adj_close, stake * (exits.adj_close / exits.paid)
    FROM legs
    JOIN exits ON exits.symbol = legs.symbol AND exits.entry_date = legs.entry_date AND exits.trade_date < end_date
    JOIN ranked drawn ON drawn.trade_date = exits.trade_date
     AND drawn.number = ('0x' || md5(concat_ws('|', 42, trial, exits.symbol, exits.trade_date))[:8])::BIGINT % exits.choices
),
last_legs AS (FROM legs QUALIFY step = max(step) OVER (PARTITION BY portfolio_id, member, trial)),
outcomes AS (
    SELECT portfolio_id, sum(step) AS steps, sum(stake * (adj_close / paid)) AS value
    FROM last_legs ASOF JOIN ranked ON last_legs.symbol = ranked.symbol AND end_date > trade_date
    GROUP BY portfolio_id, trial
)
SELECT portfolio_id, sum(steps)::BIGINT AS reinvestments, avg(value) AS mean_value, min(value) AS worst_value,
       quantile_cont(value, 0.99) AS p99, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.25) AS p25
FROM outcomes GROUP BY portfolio_id
