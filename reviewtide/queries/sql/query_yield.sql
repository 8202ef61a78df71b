WITH found AS ${found_links},
pages AS (SELECT DISTINCT fetched_at, search_query, page_start FROM search_responses),
items AS (SELECT DISTINCT * FROM ${search_items}),
links AS (
    SELECT link, count(DISTINCT search_query) AS finders, first(search_query ORDER BY fetched_at, target_rank) AS finder
    FROM found
    GROUP BY link
)
SELECT search_query, category,
       (SELECT count(*) FROM pages WHERE search_query = t.search_query) AS page_cnt,
       (SELECT count(*) FROM items WHERE search_query = t.search_query) AS item_cnt,
       (SELECT count(DISTINCT link) FROM found WHERE search_query = t.search_query) AS link_cnt,
       (SELECT count(*) FROM links WHERE finder = t.search_query AND finders = 1) AS exclusive_cnt,
       (SELECT count(*) FROM links WHERE finder = t.search_query) AS first_cnt
FROM search_targets t
