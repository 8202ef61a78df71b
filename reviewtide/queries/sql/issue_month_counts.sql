SELECT term AS keyword, ym, count(*) AS cnt
FROM ${issue_rows}
GROUP BY term, ym
QUALIFY row_number() OVER (PARTITION BY term ORDER BY ym DESC NULLS LAST) <= 3
