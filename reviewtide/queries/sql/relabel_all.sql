WITH texts AS (FROM reviews), terms AS (FROM lexicon_draft)
SELECT review_id, r.sentiment AS old_sentiment, label AS sentiment, r.sentiment IS DISTINCT FROM label AS changed
FROM ${scored_texts} r
