WITH tokens AS (
    SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT review_id, ${tokens_of_text} AS words FROM reviews)
)
SELECT term, if(near.place < mention.place, 'before', 'after') AS side, near.word, count(*) AS mention_cnt,
       count(DISTINCT near.review_id) AS review_cnt
FROM tokens mention
JOIN ${issue_terms} ON contains(mention.word, term)
JOIN tokens near ON near.review_id = mention.review_id AND abs(near.place - mention.place) = 1
GROUP BY ALL
