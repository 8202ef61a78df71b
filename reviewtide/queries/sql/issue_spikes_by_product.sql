SELECT product_id, term, brand, category, months[1] AS latest_ym, months[2] AS prev_ym, counts[1] AS latest,
       counts[2] AS prev
FROM (
    SELECT product_id, term, list(ym ORDER BY ym DESC) AS months, list(cnt ORDER BY ym DESC) AS counts
    FROM (SELECT product_id, term, ym, count(DISTINCT review_id) AS cnt FROM ${issue_rows} WHERE ym IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
JOIN products USING (product_id)
WHERE counts[1] / counts[2] >= 1.5
