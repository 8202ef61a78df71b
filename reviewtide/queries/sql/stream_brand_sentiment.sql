SELECT brand, date_trunc('week', collected_at)::DATE - 7 * back::INTEGER AS window_start, count(*) AS review_cnt,
       count(*) FILTER (sentiment = 'positive') AS positive_cnt, count(*) FILTER (sentiment = 'negative') AS negative_cnt,
       count(*) FILTER (sentiment = 'negative') / count(*) AS negative_share
FROM reviews JOIN products USING (product_id) CROSS JOIN range(4) AS weeks(back)
WHERE sentiment IS NOT NULL
GROUP BY ALL
