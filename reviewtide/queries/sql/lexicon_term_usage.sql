SELECT term, polarity, count(review_id) AS review_cnt,
       count(*) FILTER (sign(pos_terms - neg_terms) <> sign(pos_terms - neg_terms - if(polarity = 'positive', 1, -1)))
           AS decisive_cnt,
       avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_star
FROM (SELECT DISTINCT term, polarity FROM lexicon WHERE polarity IN ('positive', 'negative'))
LEFT JOIN ${scored_reviews} ON contains(review_text, term)
GROUP BY term, polarity
