SELECT review_id, delivery_id, collected_at AS received_at, product_id, review_text, star_rating, helpful_cnt,
       first_received, versions
FROM ${last_deliveries}
