SELECT review_id, category, sentiment,
       row_number() OVER (stratum ORDER BY md5('audit:' || review_id), review_id)::INTEGER AS place, review_text,
       count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM reviews JOIN products USING (product_id)
WHERE sentiment IS NOT NULL
WINDOW stratum AS (PARTITION BY category, sentiment)
QUALIFY place <= 20
