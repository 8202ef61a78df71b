SELECT category, coalesce(sum(parsed), 0)::BIGINT AS parsed, coalesce(sum(inserted), 0)::BIGINT AS inserted
FROM (SELECT DISTINCT category FROM search_targets)
LEFT JOIN (SELECT product_id AS category, count(*) AS parsed FROM ${normalize_reviews} GROUP BY 1) USING (category)
LEFT JOIN (SELECT product_id AS category, count(*) AS inserted FROM ${collect_reviews} GROUP BY 1) USING (category)
GROUP BY ROLLUP (category)
