SELECT sentiment, count(*) AS cnt, count(*) FILTER (was_pending) AS labelled,
       coalesce(sum(tokens) FILTER (was_pending), 0)::BIGINT AS keyword_rows
FROM ${label_pending}
LEFT JOIN (SELECT review_id, count(*) AS tokens FROM ${keyword_frequencies} GROUP BY 1) USING (review_id)
GROUP BY sentiment
