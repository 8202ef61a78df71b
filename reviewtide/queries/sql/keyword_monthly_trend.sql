WITH monthly AS (
    SELECT keyword, date_trunc('month', review_date) AS month, count(*) AS review_cnt,
           count(*) FILTER (sentiment = 'negative') AS negative_cnt, sum(coalesce(frequency, 1))::BIGINT AS occurrences
    FROM ${compact_keywords} JOIN reviews USING (review_id)
    WHERE review_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.keyword, strftime(m.month, '%Y-%m') AS ym, m.review_cnt, m.negative_cnt, m.occurrences,
       coalesce(p.review_cnt, 0) AS prev_cnt,
       sum(m.review_cnt) OVER (PARTITION BY m.keyword ORDER BY m.month)::BIGINT AS running_cnt
FROM monthly m
LEFT JOIN monthly p ON p.keyword = m.keyword AND p.month + INTERVAL 1 MONTH = m.month
