WITH pages AS (
    SELECT *, fetched_at - lag(fetched_at) OVER history > INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT fetched_at, search_query, page_start, len(items) AS found FROM ${page_items})
    WINDOW history AS (PARTITION BY search_query ORDER BY fetched_at)
)
SELECT search_query, min(fetched_at) AS run_start, max(fetched_at) AS run_end, count(*) AS page_cnt,
       count(*) FILTER (found IS NULL) AS failed_cnt, count(*) FILTER (found = 0) AS empty_cnt,
       coalesce(sum(found), 0)::BIGINT AS item_cnt
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY search_query ORDER BY fetched_at) AS run FROM pages)
GROUP BY search_query, run
