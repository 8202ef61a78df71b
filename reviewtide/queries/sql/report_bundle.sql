SELECT report, row_cnt, coalesce(total, 0)::BIGINT AS measure
FROM (
    SELECT 'rating_trend' AS report, count(*) AS row_cnt, sum(review_cnt) AS total FROM ${rating_trend}
    UNION ALL SELECT 'brand_sentiment', count(*), sum(cnt) FROM ${brand_sentiment}
    UNION ALL SELECT 'top_negative_keywords', count(*), sum(freq) FROM ${top_negative_keywords}
    UNION ALL SELECT 'weekly_collection', count(*), sum(collected) FROM ${weekly_collection}
    UNION ALL SELECT 'issue_spikes', count(*), sum(latest) FROM ${issue_spikes}
    UNION ALL SELECT 'export_reviews_csv', count(*), sum(helpful_cnt) FROM ${export_reviews_csv}
    UNION ALL SELECT 'export_keywords_csv', count(*), sum(frequency) FROM ${export_keywords_csv}
)
