SELECT grouping(category, brand, year_month, sentiment)::INTEGER AS rolled_up, category, brand, year_month, sentiment,
       count(*) AS review_cnt, count(DISTINCT product_id) AS product_cnt,
       sum(coalesce(helpful_cnt, 0))::BIGINT AS helpful_sum,
       avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_star
FROM (SELECT *, strftime(review_date, '%Y-%m') AS year_month FROM reviews JOIN products USING (product_id))
GROUP BY CUBE (category, brand, year_month, sentiment)
HAVING count(*) > 0
