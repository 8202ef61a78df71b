WITH used AS (
    SELECT DISTINCT category, review_id, keyword
    FROM keywords JOIN reviews USING (review_id) JOIN products USING (product_id)
    WHERE keyword IS NOT NULL AND category IS NOT NULL
),
scored AS (
    SELECT *, review_cnt * ln((review_cnt * n) / (c * total_cnt)) AS score
    FROM (SELECT category, keyword, count(*) AS review_cnt FROM used GROUP BY ALL)
    JOIN (SELECT keyword, count(*) AS total_cnt FROM used GROUP BY ALL) USING (keyword)
    JOIN (SELECT category, count(DISTINCT review_id) AS c FROM used GROUP BY ALL) USING (category)
    CROSS JOIN (SELECT count(DISTINCT review_id) AS n FROM used)
    WHERE review_cnt * n > c * total_cnt
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, keyword)::INTEGER AS place,
       keyword, review_cnt, total_cnt, score
FROM scored
QUALIFY place <= 20
