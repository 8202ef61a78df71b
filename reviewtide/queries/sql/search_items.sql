SELECT fetched_at, search_query, page_start, (place - 1)::INTEGER AS pos,
       coalesce(item ->> 'title', '') AS title,
       coalesce(item ->> 'description', '') AS description,
       coalesce(item ->> 'link', '') AS link,
       coalesce(item ->> 'postdate', '') AS postdate,
       coalesce(item ->> 'bloggername', '') AS bloggername
FROM (
    SELECT fetched_at, search_query, page_start, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM ${page_items}
)
WHERE json_type(item) = 'OBJECT'
