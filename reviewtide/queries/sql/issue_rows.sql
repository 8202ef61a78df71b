-- Each keyword row of a stored review, once per issue term in it, with the review's columns.
SELECT term_rank, term, reviews.*, strftime(review_date, '%Y-%m') AS ym
FROM keywords
JOIN (FROM (SELECT DISTINCT keyword FROM keywords) JOIN ${issue_terms} ON regexp_matches(keyword, pattern)) USING (keyword)
JOIN reviews USING (review_id)
