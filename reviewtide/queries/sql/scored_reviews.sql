-- The stored reviews with the scores and label of the lexicon.
WITH texts AS (FROM reviews), terms AS (FROM lexicon)
FROM ${scored_texts}
