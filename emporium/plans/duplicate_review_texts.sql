-- Messages shared by several stored reviews after folding case and white space.
WITH sreviews AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews))
    WHERE rk = 1
)
SELECT text, count(DISTINCT review_id) AS reviews, count(DISTINCT order_id) AS orders,
       min(review_score) AS min_score, max(review_score) AS max_score
FROM (SELECT *, trim(regexp_replace(lower(review_comment_message), '\s+', ' ', 'g')) AS text
      FROM sreviews WHERE review_comment_message IS NOT NULL)
GROUP BY 1 HAVING count(DISTINCT review_id) >= 2
