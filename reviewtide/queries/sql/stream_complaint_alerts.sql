WITH texts AS (SELECT DISTINCT * FROM incoming_reviews), terms AS (FROM lexicon)
SELECT delivery_id, review_id, product_id, brand, received_at, string_agg(term, ',' ORDER BY term_rank) AS terms
FROM ${scored_texts}
JOIN ${issue_terms} ON regexp_matches(review_text, pattern)
LEFT JOIN products USING (product_id)
WHERE label = 'negative'
GROUP BY ALL
