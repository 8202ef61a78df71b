SELECT nullif(keyword, '') AS keyword, frequency, nullif(sentiment, '') AS sentiment, review_date,
       nullif(brand, '') AS brand, nullif(category, '') AS category
FROM keywords JOIN reviews USING (review_id) JOIN products USING (product_id)
