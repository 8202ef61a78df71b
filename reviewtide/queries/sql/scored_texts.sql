-- The rows of a table called texts, scored and labelled with the terms of a table called terms.
SELECT *, CASE WHEN pos_terms > neg_terms THEN 'positive' WHEN pos_terms < neg_terms THEN 'negative' ELSE 'neutral' END AS label
FROM (
    SELECT *,
           (SELECT count(DISTINCT term) FROM terms
            WHERE polarity = 'positive' AND term <> '' AND contains(review_text, term)) AS pos_terms,
           (SELECT count(DISTINCT term) FROM terms
            WHERE polarity = 'negative' AND term <> '' AND contains(review_text, term)) AS neg_terms
    FROM texts
)
