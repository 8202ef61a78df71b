SELECT week, collected, avg_star
FROM ${stream_weekly_collection}
ORDER BY week DESC
LIMIT 8
