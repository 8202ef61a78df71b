WITH pages AS (
    SELECT DISTINCT fetched_at, search_query, page_start, date_trunc('week', fetched_at)::DATE AS week, len(items) AS found
    FROM ${page_items}
),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM pages),
uncovered AS (
    SELECT search_query, week, count(fetched_at) AS attempts
    FROM search_targets CROSS JOIN weeks LEFT JOIN pages USING (search_query, week)
    GROUP BY ALL
    HAVING coalesce(max(found), 0) = 0
)
SELECT search_query, min(week) AS first_week, max(week) AS last_week, count(*) AS week_cnt,
       sum(attempts)::BIGINT AS attempts
FROM (SELECT *, week - 7 * row_number() OVER (PARTITION BY search_query ORDER BY week)::INTEGER AS gap FROM uncovered)
GROUP BY search_query, gap
