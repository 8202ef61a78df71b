SELECT delivery_id, review_id, product_id, stars AS star_rating, review_text, NULL::VARCHAR AS sentiment,
       written AS review_date, votes AS helpful_cnt, received_at AS collected_at,
       concat_ws(',',
                 CASE WHEN coalesce(review_id, '') = '' THEN 'review_id' END,
                 CASE WHEN raw.star_rating IS NOT NULL AND stars IS NULL THEN 'star_rating' END,
                 CASE WHEN raw.review_date IS NOT NULL AND written IS NULL THEN 'review_date' END,
                 CASE WHEN raw.helpful_cnt IS NOT NULL AND votes IS NULL THEN 'helpful_cnt' END) AS problems,
       coalesce(review_id, '') <> '' AS accepted
FROM (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(star_rating, '-?[0-9]{1,18}') THEN star_rating::BIGINT END AS stars,
           CASE WHEN regexp_full_match(helpful_cnt, '-?[0-9]{1,18}') THEN helpful_cnt::BIGINT END AS votes,
           CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date >= '0001'
                THEN try_cast(review_date AS DATE) END AS written
    FROM incoming_reviews
) raw
