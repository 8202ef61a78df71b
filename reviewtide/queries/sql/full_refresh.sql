WITH new_reviews AS ${collect_reviews},
texts AS (FROM reviews UNION ALL FROM new_reviews),
terms AS (FROM lexicon),
final_products AS (FROM products UNION ALL SELECT * EXCLUDE (inserted) FROM ${category_products} WHERE inserted),
final_reviews AS (SELECT * REPLACE (label AS sentiment) FROM ${scored_texts}),
final_keywords AS (
    SELECT review_id, keyword, frequency FROM keywords
    UNION ALL
    SELECT review_id, keyword, count(*)
    FROM (SELECT review_id, unnest(${tokens_of_text}) AS keyword FROM texts) ANTI JOIN keywords USING (review_id, keyword)
    GROUP BY ALL
)
FROM (
    WITH products AS (FROM final_products), reviews AS (FROM final_reviews), keywords AS (FROM final_keywords)
    SELECT (SELECT count(*) FROM products) AS product_rows, total, (SELECT count(*) FROM keywords) AS keyword_rows,
           (SELECT count(*) FROM new_reviews) AS inserted, today_new, positive, negative, neutral, top_neg,
           (SELECT coalesce(string_agg(term, ',' ORDER BY term_rank), '')
            FROM ${issue_spikes} JOIN ${issue_terms} ON term = keyword) AS spikes,
           (SELECT count(*) FROM ${export_reviews_csv}) AS exported_reviews,
           (SELECT count(*) FROM ${export_keywords_csv}) AS exported_keywords
    FROM ${run_summary}
)
