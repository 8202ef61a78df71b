WITH changes AS (
    SELECT *, review_text IS DISTINCT FROM lag(review_text) OVER history AS changed
    FROM (SELECT DISTINCT * FROM ${item_texts} WHERE link <> '')
    WINDOW history AS (PARTITION BY link ORDER BY fetched_at, search_query, page_start, pos)
),
versions AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY link ORDER BY fetched_at, search_query, page_start, pos) AS number
    FROM changes
)
SELECT link, number::INTEGER AS version, review_text, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS sightings
FROM versions
WHERE link IN (SELECT link FROM versions WHERE number = 2)
GROUP BY ALL
