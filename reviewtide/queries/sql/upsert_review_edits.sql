WITH winners AS ${last_deliveries},
merged AS (
    SELECT *, 'unchanged' AS outcome FROM reviews ANTI JOIN winners USING (review_id)
    UNION ALL
    SELECT review_id, product_id, star_rating, review_text, NULL, review_date, helpful_cnt, first_received, 'inserted'
    FROM winners ANTI JOIN reviews USING (review_id)
    UNION ALL
    SELECT review_id, r.product_id, w.star_rating, w.review_text,
           CASE WHEN w.review_text IS NOT DISTINCT FROM r.review_text THEN r.sentiment END,
           r.review_date, w.helpful_cnt, r.collected_at,
           if(w.review_text IS DISTINCT FROM r.review_text OR w.star_rating IS DISTINCT FROM r.star_rating
              OR w.helpful_cnt IS DISTINCT FROM r.helpful_cnt, 'updated', 'unchanged')
    FROM reviews r JOIN winners w USING (review_id)
)
SELECT *, (SELECT count(*) FROM keywords k WHERE k.review_id = m.review_id AND NOT EXISTS (
    FROM reviews r WHERE r.review_id = m.review_id AND r.review_text IS DISTINCT FROM m.review_text
)) AS keyword_rows
FROM merged m
