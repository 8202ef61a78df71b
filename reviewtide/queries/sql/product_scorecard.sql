WITH top_issues AS (
    SELECT product_id, term, count(DISTINCT review_id) AS cnt
    FROM ${issue_rows}
    GROUP BY product_id, term, term_rank
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY cnt DESC, term_rank) = 1
)
SELECT product_id, brand, category, count(review_id) AS review_cnt,
       avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_star,
       avg((sentiment = 'negative')::INTEGER) AS negative_share, max(review_date) AS last_review,
       term AS top_issue, coalesce(cnt, 0) AS top_issue_cnt
FROM products LEFT JOIN reviews USING (product_id) LEFT JOIN top_issues USING (product_id)
GROUP BY ALL
