-- The number of rows that each keyword has in negative reviews.
SELECT keyword, count(*) AS freq
FROM keywords JOIN reviews USING (review_id)
WHERE sentiment = 'negative' AND keyword IS NOT NULL
GROUP BY keyword
