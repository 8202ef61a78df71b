SELECT product_id, category, price AS stored_price, latest_price, received_at
FROM products
JOIN (
    SELECT product_id, received_at, CASE WHEN regexp_full_match(price, '[0-9]{1,18}') THEN price::BIGINT END AS latest_price
    FROM incoming_products
    WHERE latest_price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, delivery_id DESC) = 1
) USING (product_id)
WHERE price IS DISTINCT FROM latest_price
