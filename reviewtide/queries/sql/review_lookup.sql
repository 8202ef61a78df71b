WITH words AS (
    SELECT review_id, count(*) AS cnt, string_agg(DISTINCT keyword, ',' ORDER BY keyword) AS listed
    FROM keywords SEMI JOIN reviews USING (review_id)
    GROUP BY review_id
)
SELECT review_id, reviews.review_id IS NOT NULL AS found, product_id, star_rating, review_text, sentiment, review_date,
       collected_at, brand, category, coalesce(cnt, 0) AS keyword_rows, coalesce(listed, '') AS keyword_list
FROM (SELECT DISTINCT review_id FROM incoming_reviews WHERE review_id <> '')
LEFT JOIN reviews USING (review_id)
LEFT JOIN products USING (product_id)
LEFT JOIN words USING (review_id)
