WITH updates AS (
    SELECT *, count(*) AS copies, epoch_us(received_at) - epoch_us(sent_at) AS delay,
           open_price IS NULL AND adj_close IS NULL AS withdrawn
    FROM bar_updates GROUP BY ALL
)
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS updates, count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (NOT withdrawn AND (isfinite(adj_close) AND isfinite(open_price) AND open_price > 0) IS NOT TRUE) AS faulty,
       count(*) FILTER (delay > 600000000) AS late_updates, max(delay) AS max_delay_micros
FROM updates GROUP BY window_start
