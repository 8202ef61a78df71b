WITH texts AS (SELECT *, date_trunc('week', fetched_at::DATE + 6)::DATE AS collected_on FROM ${first_posts}),
terms AS (FROM lexicon),
posts AS ${scored_texts},
runs AS (
    SELECT date_trunc('week', fetched_at::DATE + 6)::DATE AS run_day, count(*) AS page_cnt,
           count(*) FILTER (status IN ('no_body', 'bad_json', 'no_items')) AS failed_cnt
    FROM ${response_quarantine} SEMI JOIN search_targets USING (search_query)
    GROUP BY ALL
),
complaints AS (
    SELECT DISTINCT review_id, collected_on, unnest(${tokens_of_text}) AS keyword FROM posts WHERE label = 'negative'
),
leaders AS (
    SELECT run_day, array_to_string(list(keyword ORDER BY freq DESC, keyword)[:3], ',') AS listed
    FROM (SELECT run_day, keyword, count(*) AS freq FROM runs JOIN complaints ON collected_on <= run_day GROUP BY ALL)
    GROUP BY run_day
)
SELECT run_day, page_cnt, failed_cnt, count(*) FILTER (collected_on = run_day) AS inserted, count(review_id) AS total,
       count(*) FILTER (label = 'positive') AS positive, count(*) FILTER (label = 'negative') AS negative,
       count(*) FILTER (label = 'neutral') AS neutral, coalesce(listed, '') AS top_neg
FROM runs LEFT JOIN leaders USING (run_day) LEFT JOIN posts ON collected_on <= run_day
GROUP BY ALL
