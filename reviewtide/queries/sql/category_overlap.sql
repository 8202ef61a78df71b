WITH found AS ${found_links},
kept AS (SELECT link, first(category ORDER BY fetched_at, target_rank) AS kept_category FROM found GROUP BY link),
sizes AS (SELECT category, count(DISTINCT link) AS links FROM found GROUP BY category)
SELECT kept_category, category AS other_category, count(DISTINCT link) AS link_cnt,
       count(DISTINCT link) / links AS lost_share
FROM found JOIN kept USING (link) JOIN sizes USING (category)
WHERE kept_category <> category
GROUP BY kept_category, category, links
