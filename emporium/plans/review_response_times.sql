-- Per creation month and score: count and answer-time statistics.
WITH sreviews AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews))
    WHERE rk = 1
)
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month, review_score, count(*) AS reviews,
       avg(h) AS avg_answer_hours, quantile_cont(h, 0.5) AS median_answer_hours,
       count(*) FILTER (WHERE h > 168) AS over_7_days
FROM (SELECT *, date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600e6 AS h FROM sreviews)
GROUP BY 1, 2
