SELECT nullif(review_id, '') AS review_id, star_rating, nullif(sentiment, '') AS sentiment, review_date, helpful_cnt,
       nullif(brand, '') AS brand, nullif(product_name, '') AS product_name, nullif(category, '') AS category, price
FROM reviews JOIN products USING (product_id)
