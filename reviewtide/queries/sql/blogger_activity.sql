WITH texts AS (FROM ${first_posts} WHERE blogger <> ''), terms AS (FROM lexicon)
SELECT blogger, count(*) AS post_cnt, count(DISTINCT product_id) AS category_cnt,
       count(*) FILTER (label = 'positive') AS positive_cnt, count(*) FILTER (label = 'negative') AS negative_cnt,
       min(review_date) AS first_post, max(review_date) AS last_post, max(that_day) AS busiest_day_cnt
FROM (SELECT *, count(review_date) OVER (PARTITION BY blogger, review_date) AS that_day FROM ${scored_texts})
GROUP BY blogger
