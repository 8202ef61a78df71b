SELECT count(*) AS total, count(*) FILTER (collected_at::DATE = DATE '2025-01-27') AS today_new,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       (SELECT coalesce(array_to_string(list(keyword ORDER BY freq DESC, keyword)[:3], ','), '')
        FROM ${negative_keyword_counts}) AS top_neg
FROM reviews
