SELECT left(md5(link), 16) AS review_id, category AS product_id, 0::BIGINT AS star_rating, review_text,
       CASE WHEN regexp_full_match(postdate, '[0-9]{8}') AND postdate >= '0001'
            THEN try_strptime(postdate, '%Y%m%d')::DATE END AS review_date,
       0::BIGINT AS helpful_cnt, bloggername AS blogger, fetched_at, target_rank, page_start, pos
FROM ${item_texts}
JOIN search_targets USING (search_query)
