SELECT review_id, keyword, id, frequency, count(*) OVER (PARTITION BY review_id, keyword) AS copies
FROM keywords
WHERE review_id IS NOT NULL AND keyword IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY review_id, keyword)
