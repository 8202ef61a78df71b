WITH complaints AS (
    SELECT review_id, brand, category, count(*) OVER (PARTITION BY brand, category) AS total
    FROM reviews JOIN products USING (product_id)
    WHERE sentiment = 'negative'
),
counts AS (
    SELECT brand, category, keyword, total, count(DISTINCT review_id) AS review_cnt
    FROM complaints JOIN keywords USING (review_id)
    WHERE length(keyword) >= 2
    GROUP BY ALL
)
SELECT brand, category, row_number() OVER (PARTITION BY brand, category ORDER BY review_cnt DESC, keyword)::INTEGER AS place,
       keyword, review_cnt, review_cnt / total AS share
FROM counts
QUALIFY place <= 20
