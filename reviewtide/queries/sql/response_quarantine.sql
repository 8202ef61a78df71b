SELECT fetched_at, search_query, page_start,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN page IS NULL THEN 'bad_json'
            WHEN items IS NULL THEN 'no_items'
            WHEN len(items) = 0 THEN 'empty_page'
            WHEN search_query NOT IN (SELECT search_query FROM search_targets) THEN 'unknown_query'
            ELSE 'ok' END AS status,
       coalesce(len(items), 0) AS item_cnt,
       count(*) AS copies
FROM ${page_items}
GROUP BY ALL
