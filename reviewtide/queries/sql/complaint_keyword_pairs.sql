WITH words AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS cnt FROM ${complaint_words})
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together, a.cnt AS cnt_a, b.cnt AS cnt_b,
       count(*) * (SELECT count(DISTINCT review_id) FROM words) / (a.cnt * b.cnt) AS lift
FROM words a JOIN words b ON a.review_id = b.review_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.cnt, b.cnt
HAVING count(*) >= 3
