WITH seen AS (
    SELECT run_day, term, ym, count(*) AS cnt
    FROM (SELECT DISTINCT collected_at::DATE AS run_day FROM reviews WHERE isodow(collected_at) = 1)
    JOIN ${issue_rows} ON collected_at::DATE <= run_day
    GROUP BY ALL
)
SELECT run_day, term, latest_ym, counts[1] AS latest, counts[2] AS prev
FROM (SELECT run_day, term, max(ym) AS latest_ym, list(cnt ORDER BY ym DESC NULLS LAST) AS counts FROM seen GROUP BY ALL)
WHERE counts[1] / counts[2] >= 1.5
