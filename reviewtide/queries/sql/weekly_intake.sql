SELECT category, count(*) FILTER (age < 7) AS collected, count(*) FILTER (age < 7 AND sentiment IS NULL) AS pending,
       count(*) FILTER (age < 7 AND sentiment = 'negative') AS negative, count(*) FILTER (age >= 7) AS prev_collected,
       count(*) FILTER (age >= 7 AND sentiment = 'negative') AS prev_negative
FROM (SELECT *, DATE '2025-01-27' - collected_at::DATE AS age FROM reviews)
LEFT JOIN products USING (product_id)
WHERE age BETWEEN 0 AND 13
GROUP BY category
