WITH ${top_picks}
SELECT top_k, count(share) AS positions, 35 * count(DISTINCT recency)::DOUBLE AS invested,
       coalesce(sum(35 * share * factor), 0) AS gross_value,
       coalesce(sum(35 * share) FILTER (factor IS NULL), 0) AS unfilled_amount
FROM sizes LEFT JOIN (FROM picks WHERE recency < 1000) USING (top_k) GROUP BY top_k
