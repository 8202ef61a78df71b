SELECT category, term,
       row_number() OVER (
           PARTITION BY category, term ORDER BY helpful_cnt DESC NULLS LAST, review_date DESC NULLS LAST, review_id
       )::INTEGER AS place,
       review_id, helpful_cnt, review_date, review_text
FROM (SELECT DISTINCT * FROM ${issue_rows} WHERE sentiment = 'negative')
JOIN products USING (product_id)
QUALIFY place <= 3
