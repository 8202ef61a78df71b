WITH counts AS (
    SELECT keyword, count(DISTINCT review_id) FILTER (star_rating IN (1, 2)) AS low_cnt,
           count(DISTINCT review_id) FILTER (star_rating IN (4, 5)) AS high_cnt
    FROM keywords JOIN reviews USING (review_id)
    WHERE keyword IS NOT NULL
    GROUP BY keyword
),
totals AS (
    SELECT count(*) FILTER (star_rating IN (1, 2))::DOUBLE AS low, count(*) FILTER (star_rating IN (4, 5))::DOUBLE AS high
    FROM reviews
)
SELECT counts.*, ((low_cnt + 0.5) / (low - low_cnt + 0.5)) / ((high_cnt + 0.5) / (high - high_cnt + 0.5)) AS odds_ratio
FROM counts, totals
WHERE low_cnt + high_cnt >= 5 AND NOT EXISTS (FROM lexicon WHERE contains(keyword, term))
