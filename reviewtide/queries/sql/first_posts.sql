-- Each post as it was first found.
SELECT *
FROM ${normalize_reviews}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at, target_rank, page_start, pos) = 1
