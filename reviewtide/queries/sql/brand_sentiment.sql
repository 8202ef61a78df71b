SELECT brand, sentiment, cnt, ((2000 * cnt + total) // (2 * total)) / 10 AS pct
FROM (
    SELECT brand, sentiment, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY brand) AS total
    FROM reviews JOIN products USING (product_id)
    WHERE sentiment IS NOT NULL
    GROUP BY brand, sentiment
)
ORDER BY brand NULLS FIRST, sentiment
