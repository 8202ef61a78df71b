WITH daily AS (
    SELECT product_id, review_date, count(*) AS cnt FROM reviews WHERE sentiment = 'negative' GROUP BY ALL
)
SELECT d.product_id, d.review_date,
       sum(if(d.review_date - e.review_date <= 6, e.cnt, 0))::BIGINT AS week_cnt,
       sum(if(d.review_date - e.review_date >= 7, e.cnt, 0))::BIGINT AS base_cnt
FROM daily d
JOIN daily e ON e.product_id = d.product_id AND d.review_date - e.review_date BETWEEN 0 AND 34
GROUP BY ALL
HAVING week_cnt >= 3 AND week_cnt >= 1.5 * base_cnt / 4
