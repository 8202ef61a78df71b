WITH counts AS (
    SELECT category, term, 13 - date_diff('month', review_date, DATE '2025-01-27') AS x, count(DISTINCT review_id) AS cnt
    FROM ${issue_rows} JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT category, term, regr_slope(coalesce(cnt, 0), x) FILTER (x < 13) AS rise,
           regr_intercept(coalesce(cnt, 0), x) FILTER (x < 13) AS origin, coalesce(max(cnt) FILTER (x = 13), 0) AS actual
    FROM (SELECT DISTINCT category, term FROM counts WHERE x BETWEEN 1 AND 12)
    CROSS JOIN range(1, 14) AS months(x)
    LEFT JOIN counts USING (category, term, x)
    GROUP BY ALL
)
SELECT category, term, round(rise, 4) + 0.0 AS slope, round(greatest(origin + 13 * rise, 0), 4) AS forecast, actual
FROM lines
