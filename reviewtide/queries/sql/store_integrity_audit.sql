SELECT 'reviews_orphan' AS check_name, count(*) AS checked,
       count(*) FILTER (NOT EXISTS (FROM products p WHERE p.product_id = r.product_id)) AS failed
FROM reviews r
UNION ALL SELECT 'reviews_undated', count(*), count(*) FILTER (review_date IS NULL) FROM reviews
UNION ALL SELECT 'reviews_pending', count(*), count(*) FILTER (sentiment IS NULL) FROM reviews
UNION ALL SELECT 'reviews_bad_rating', count(*), count(*) FILTER (star_rating < 0 OR star_rating > 5) FROM reviews
UNION ALL
SELECT 'reviews_no_keywords', count(*), count(sentiment) FILTER (NOT EXISTS (FROM keywords k WHERE k.review_id = r.review_id))
FROM reviews r
UNION ALL
SELECT 'keywords_orphan', count(*), count(*) FILTER (NOT EXISTS (FROM reviews r WHERE r.review_id = k.review_id))
FROM keywords k
UNION ALL SELECT 'keywords_incomplete', count(*), count(*) FILTER (keyword IS NULL OR frequency IS NULL) FROM keywords
UNION ALL
SELECT 'keywords_repeated', count(*),
       count(*) FILTER (EXISTS (FROM keywords e WHERE e.review_id = k.review_id AND e.keyword = k.keyword AND e.id < k.id))
FROM keywords k
UNION ALL
SELECT 'products_unreviewed', count(*), count(*) FILTER (NOT EXISTS (FROM reviews r WHERE r.product_id = p.product_id))
FROM products p
