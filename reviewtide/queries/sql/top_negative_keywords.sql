SELECT keyword, freq
FROM ${negative_keyword_counts}
WHERE length(keyword) >= 2
ORDER BY freq DESC, keyword
LIMIT 20
