WITH rated AS (
    SELECT label, CASE WHEN star_rating < 3 THEN 'negative' WHEN star_rating = 3 THEN 'neutral' ELSE 'positive' END AS implied
    FROM ${scored_reviews}
    WHERE star_rating BETWEEN 1 AND 5
)
SELECT *, agreed / nullif(by_text, 0) AS label_precision, agreed / nullif(by_rating, 0) AS label_recall
FROM (
    SELECT sentiment,
           (SELECT count(*) FROM rated WHERE implied = sentiment) AS by_rating,
           (SELECT count(*) FROM rated WHERE label = sentiment) AS by_text,
           (SELECT count(*) FROM rated WHERE label = sentiment AND implied = sentiment) AS agreed
    FROM (VALUES ('positive'), ('negative'), ('neutral')) AS labels(sentiment)
)
