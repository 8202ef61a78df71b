SELECT sentiment, count(*) AS cnt
FROM reviews
WHERE sentiment IS NOT NULL
GROUP BY sentiment
