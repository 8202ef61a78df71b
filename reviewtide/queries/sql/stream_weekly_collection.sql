SELECT strftime(collected_at, '%Y-W%W') AS week, count(*) AS collected, count(*) FILTER (sentiment IS NULL) AS pending,
       ${rounded_mean_star} AS avg_star
FROM reviews
GROUP BY week
