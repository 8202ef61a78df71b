WITH volume AS (
    SELECT category, date_trunc('month', review_date) AS month, strftime(review_date, '%Y-%m') AS ym, count(*) AS review_cnt
    FROM reviews JOIN products USING (product_id)
    WHERE category IS NOT NULL AND review_date IS NOT NULL
      AND review_id IN (SELECT review_id FROM keywords WHERE keyword IS NOT NULL)
    GROUP BY ALL
),
issues AS (
    SELECT category, term, ym, count(DISTINCT review_id) AS cnt FROM ${issue_rows} JOIN products USING (product_id) GROUP BY ALL
),
rates AS (
    SELECT category, term, month, ym, review_cnt, coalesce(cnt, 0) AS issue_cnt
    FROM volume CROSS JOIN ${issue_terms} LEFT JOIN issues USING (category, term, ym)
)
SELECT r.category, r.term, r.ym, r.review_cnt, r.issue_cnt, r.issue_cnt / r.review_cnt AS rate,
       p.issue_cnt / p.review_cnt AS prev_rate,
       coalesce(r.issue_cnt > 0 AND 2 * r.issue_cnt * p.review_cnt >= 3 * p.issue_cnt * r.review_cnt, false) AS spike
FROM rates r
LEFT JOIN rates p ON p.category = r.category AND p.term = r.term AND p.month + INTERVAL 1 MONTH = r.month
