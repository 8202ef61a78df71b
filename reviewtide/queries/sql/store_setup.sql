WITH cells AS (
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'keywords', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM keywords) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, 0::BIGINT AS rows_before, count(*) AS row_cnt, count(*) - count(cell) AS null_cnt,
       count(DISTINCT cell) AS distinct_cnt
FROM cells
GROUP BY table_name, column_name
