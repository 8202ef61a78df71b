SELECT review_id, product_id, star_rating, review_text, NULL::VARCHAR AS sentiment, review_date, helpful_cnt,
       fetched_at AS collected_at
FROM ${first_posts}
ANTI JOIN reviews USING (review_id)
