SELECT brand, first(brand) OVER (PARTITION BY folded ORDER BY product_cnt DESC, brand) AS usual_brand, product_cnt, review_cnt
FROM (
    SELECT brand, lower(regexp_replace(nfc_normalize(brand), '[\s\p{Z}]', '', 'g')) AS folded,
           count(DISTINCT product_id) AS product_cnt, count(review_id) AS review_cnt
    FROM products LEFT JOIN reviews USING (product_id)
    GROUP BY brand
)
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
