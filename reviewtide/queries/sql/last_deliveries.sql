-- The last accepted delivery of each review, with the time of the first and the number of them.
SELECT *, min(collected_at) OVER review AS first_received, count(*) OVER review AS versions
FROM ${conform_reviews}
WHERE accepted
WINDOW review AS (PARTITION BY review_id)
QUALIFY row_number() OVER (review ORDER BY collected_at DESC, delivery_id DESC) = 1
