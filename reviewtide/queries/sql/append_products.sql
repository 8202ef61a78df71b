SELECT *, false AS inserted FROM products
UNION ALL
SELECT product_id, brand, product_name, category,
       CASE WHEN regexp_full_match(price, '-?[0-9]{1,18}') THEN price::BIGINT END, received_at::DATE, true
FROM incoming_products ANTI JOIN products USING (product_id)
WHERE product_id <> ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at, delivery_id) = 1
