SELECT term, months[1] AS latest_ym, counts[1] AS latest, months[2] AS prev_ym, counts[2] AS prev,
       coalesce(counts[1] / counts[2] >= 1.5, false) AS spike
FROM (
    SELECT keyword AS term, list(ym ORDER BY ym DESC NULLS LAST) AS months, list(cnt ORDER BY ym DESC NULLS LAST) AS counts
    FROM ${issue_month_counts}
    GROUP BY keyword
)
