SELECT *, false AS inserted FROM reviews
UNION ALL
SELECT * EXCLUDE (delivery_id, problems, accepted), true
FROM ${conform_reviews} ANTI JOIN reviews USING (review_id)
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY collected_at, delivery_id) = 1
