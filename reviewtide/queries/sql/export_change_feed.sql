WITH texts AS ${upsert_review_edits}, terms AS (FROM lexicon),
final_products AS ${append_products},
final_reviews AS (SELECT * REPLACE (coalesce(sentiment, label) AS sentiment) FROM ${scored_texts}),
earlier AS (SELECT *, true AS was_exported FROM ${export_reviews_csv}),
later AS (WITH products AS (FROM final_products), reviews AS (FROM final_reviews) FROM ${export_reviews_csv}),
compared AS (
    SELECT later.*, was_exported, concat_ws(',',
        if(later.star_rating IS DISTINCT FROM earlier.star_rating, 'star_rating', NULL),
        if(later.sentiment IS DISTINCT FROM earlier.sentiment, 'sentiment', NULL),
        if(later.review_date IS DISTINCT FROM earlier.review_date, 'review_date', NULL),
        if(later.helpful_cnt IS DISTINCT FROM earlier.helpful_cnt, 'helpful_cnt', NULL),
        if(later.brand IS DISTINCT FROM earlier.brand, 'brand', NULL),
        if(later.product_name IS DISTINCT FROM earlier.product_name, 'product_name', NULL),
        if(later.category IS DISTINCT FROM earlier.category, 'category', NULL),
        if(later.price IS DISTINCT FROM earlier.price, 'price', NULL)) AS differing
    FROM later LEFT JOIN earlier ON later.review_id IS NOT DISTINCT FROM earlier.review_id
)
SELECT review_id,
       CASE WHEN was_exported THEN 'updated'
            WHEN coalesce(review_id, '') IN (SELECT review_id FROM reviews) THEN 'adopted'
            ELSE 'new' END AS change_type,
       if(was_exported, differing, '') AS changed_columns,
       star_rating, sentiment, review_date, helpful_cnt, brand, product_name, category, price
FROM compared
WHERE was_exported IS NULL OR differing <> ''
