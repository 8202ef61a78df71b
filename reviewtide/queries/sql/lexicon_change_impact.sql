SELECT category, now.sentiment AS current_label, draft.sentiment AS draft_label, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY category, now.sentiment) AS share
FROM reviews
JOIN ${sentiment_labels} now USING (review_id)
JOIN ${relabel_all} draft USING (review_id)
LEFT JOIN products USING (product_id)
GROUP BY category, now.sentiment, draft.sentiment
