SELECT category, named.brand, count(*) AS post_cnt, count(*) FILTER (sentiment = 'positive') AS positive_cnt,
       count(*) FILTER (sentiment = 'negative') AS negative_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM reviews
JOIN (FROM products WHERE brand = '블로그') USING (product_id)
JOIN (SELECT DISTINCT brand FROM products WHERE brand NOT IN ('', '블로그')) named ON contains(review_text, named.brand)
GROUP BY category, named.brand
