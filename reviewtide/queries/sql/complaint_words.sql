-- The distinct keywords of each negative review.
SELECT DISTINCT review_id, keyword
FROM keywords JOIN reviews USING (review_id)
WHERE sentiment = 'negative' AND keyword IS NOT NULL
