SELECT keyword, freq, row_number() OVER (ORDER BY freq DESC, keyword)::INTEGER AS place
FROM ${top_negative_keywords}
ORDER BY place
