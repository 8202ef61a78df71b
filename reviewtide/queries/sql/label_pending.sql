SELECT review_id, coalesce(r.sentiment, label) AS sentiment, r.sentiment IS NULL AS was_pending
FROM ${scored_reviews} r
