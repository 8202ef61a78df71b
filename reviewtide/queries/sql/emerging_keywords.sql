SELECT keyword, latest, prev, latest / nullif(prev, 0) AS ratio, first_seen, negative_cnt
FROM (
    SELECT keyword, count(DISTINCT review_id) FILTER (ym = '2025-01') AS latest,
           count(DISTINCT review_id) FILTER (ym = '2024-12') AS prev, min(review_date) AS first_seen,
           count(DISTINCT review_id) FILTER (ym = '2025-01' AND sentiment = 'negative') AS negative_cnt
    FROM keywords JOIN (SELECT *, strftime(review_date, '%Y-%m') AS ym FROM reviews) USING (review_id)
    WHERE keyword IS NOT NULL
    GROUP BY keyword
)
WHERE latest >= 3 AND latest >= 1.5 * prev
