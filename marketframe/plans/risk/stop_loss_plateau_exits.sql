WITH ${prices},
${members},
held AS (
    SELECT portfolio_id, symbol, trade_date, adj_close,
           first_value(trade_date) OVER path AS entry_date, first_value(adj_close) OVER path AS paid,
           max(adj_close) OVER path AS peak, lead(trade_date) OVER path IS NULL AS is_last
    FROM members JOIN prices USING (symbol) WHERE trade_date > start_date AND trade_date < end_date
    WINDOW path AS (PARTITION BY portfolio_id, symbol ORDER BY trade_date)
),
marked AS (
    SELECT *, CASE WHEN adj_close <= 0.9 * paid THEN 'stop_loss'
                   WHEN row_number() OVER (PARTITION BY portfolio_id, symbol, peak ORDER BY trade_date) = 21 THEN 'plateau'
                   WHEN is_last THEN 'period_end' END AS reason
    FROM held
)
SELECT portfolio_id, symbol, entry_date, trade_date AS exit_date, reason, adj_close / paid AS growth
FROM marked WHERE reason IS NOT NULL QUALIFY trade_date = min(trade_date) OVER (PARTITION BY portfolio_id, symbol)
