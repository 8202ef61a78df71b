WITH RECURSIVE strong AS (FROM ${complaint_keyword_pairs} WHERE 5 * together >= cnt_a + cnt_b - together),
links AS (SELECT keyword_a AS a, keyword_b AS b FROM strong UNION SELECT keyword_b, keyword_a FROM strong),
reached(keyword, origin) AS (SELECT a, a FROM links UNION SELECT b, origin FROM reached JOIN links ON a = keyword),
themes AS (SELECT keyword, min(origin) AS theme FROM reached GROUP BY keyword)
SELECT keyword, theme, theme_size, theme_reviews
FROM themes
JOIN (
    SELECT theme, count(DISTINCT keyword) AS theme_size, count(DISTINCT review_id) AS theme_reviews
    FROM themes JOIN ${complaint_words} USING (keyword)
    GROUP BY theme
) USING (theme)
