SELECT product_id, count(*) AS review_cnt, count(*) FILTER (sentiment = 'negative') AS negative_cnt,
       min(collected_at) AS missing_since,
       coalesce(product_id IN (SELECT product_id FROM incoming_products), false) AS is_delivered
FROM reviews ANTI JOIN products USING (product_id)
WHERE product_id <> ''
GROUP BY product_id
