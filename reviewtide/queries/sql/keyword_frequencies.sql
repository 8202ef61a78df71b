SELECT review_id, keyword, count(*) AS frequency
FROM (SELECT review_id, unnest(${tokens_of_text}) AS keyword FROM reviews)
GROUP BY ALL
