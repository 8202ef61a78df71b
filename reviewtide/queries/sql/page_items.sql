-- Each response with its array of items, which is null unless the body is a JSON object that has one.
SELECT *,
       CASE WHEN json_type(page, '$.items') = 'ARRAY' THEN json_extract(page, '$.items[*]') END AS items
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS page
    FROM search_responses
)
