-- The items of targeted responses that have a link.
SELECT link, search_query, category, fetched_at, target_rank
FROM ${search_items}
JOIN search_targets USING (search_query)
WHERE link <> ''
