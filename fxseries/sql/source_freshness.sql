WITH m AS (SELECT feed, max(updated_at) AS max_updated_at FROM daily_quotes GROUP BY feed)
SELECT feed, max_updated_at,
       (epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max_updated_at)) / 3600000000.0 AS age_hours,
       CASE WHEN TIMESTAMP '2025-01-03 00:00:00' - max_updated_at <= INTERVAL 3 DAY THEN 'pass'
            WHEN TIMESTAMP '2025-01-03 00:00:00' - max_updated_at <= INTERVAL 7 DAY THEN 'warn' ELSE 'error' END AS status
FROM m
