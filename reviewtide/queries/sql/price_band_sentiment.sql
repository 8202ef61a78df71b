WITH banded AS (
    SELECT *, 1 + 4 * (rank() OVER (PARTITION BY category ORDER BY price) - 1) // count(*) OVER (PARTITION BY category) AS band
    FROM products
    WHERE category IS NOT NULL AND price > 0
)
SELECT category, band::INTEGER AS band, count(DISTINCT product_id) AS product_cnt, min(price) AS min_price,
       max(price) AS max_price, count(review_id) AS review_cnt,
       avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_star,
       avg((sentiment = 'negative')::INTEGER) AS negative_share
FROM banded LEFT JOIN reviews USING (product_id)
GROUP BY ALL
