SELECT *
FROM ${keyword_frequencies}
ANTI JOIN keywords USING (review_id, keyword)
WHERE review_id IN (SELECT review_id FROM reviews WHERE sentiment IS NULL)
