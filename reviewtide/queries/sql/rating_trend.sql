SELECT category, strftime(review_date, '%Y-%m') AS year_month, ${rounded_mean_star} AS avg_star, count(*) AS review_cnt
FROM reviews JOIN products USING (product_id)
WHERE review_date IS NOT NULL
GROUP BY category, year_month
ORDER BY category NULLS FIRST, year_month
