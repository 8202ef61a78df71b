WITH texts AS ${collect_reviews}, terms AS (FROM lexicon),
added AS (
    SELECT review_id, count(DISTINCT keyword) AS cnt
    FROM (SELECT review_id, unnest(${tokens_of_text}) AS keyword FROM texts) ANTI JOIN keywords USING (review_id, keyword)
    GROUP BY review_id
)
SELECT review_id, product_id, star_rating, review_text, label AS sentiment, review_date, helpful_cnt, collected_at,
       coalesce(cnt, 0) AS keyword_rows
FROM ${scored_texts} LEFT JOIN added USING (review_id)
