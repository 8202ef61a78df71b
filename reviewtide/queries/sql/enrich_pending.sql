SELECT review_id, sentiment, was_pending, count(keyword) AS keywords_added,
       coalesce(sum(frequency), 0)::BIGINT AS frequency_added
FROM ${label_pending}
LEFT JOIN ${append_keywords} USING (review_id)
GROUP BY ALL
