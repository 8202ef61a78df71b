SELECT *, false AS inserted FROM products WHERE product_id IN (SELECT category FROM search_targets)
UNION ALL
SELECT DISTINCT category, '블로그', category, category, 0, DATE '2025-01-27', true
FROM search_targets
WHERE category NOT IN (SELECT product_id FROM products)
