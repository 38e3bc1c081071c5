WITH ${top_picks},
scores AS (
    SELECT top_k, date_trunc('month', next_date)::DATE AS month_start, coalesce(sum(share * coalesce(factor, 1)), 1) AS score
    FROM (SELECT next_date, unnest([1, 3, 10, 100]) AS top_k FROM calendar WHERE next_date IS NOT NULL)
    LEFT JOIN picks USING (next_date, top_k) GROUP BY top_k, next_date
),
candidates AS (
    SELECT tested.month_start, top_k, avg(score) AS train_score, test_score
    FROM (SELECT top_k, month_start, avg(score) AS test_score FROM scores GROUP BY ALL) tested
    JOIN scores USING (top_k)
    WHERE date_diff('month', scores.month_start, tested.month_start) BETWEEN 1 AND 12
    GROUP BY ALL HAVING count(DISTINCT scores.month_start) = 12
)
SELECT * FROM (FROM candidates QUALIFY train_score >= max(train_score) OVER (PARTITION BY month_start) - 1e-9)
QUALIFY top_k = min(top_k) OVER (PARTITION BY month_start)
