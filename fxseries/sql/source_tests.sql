WITH mxn AS (SELECT id, feed, date_val, updated_at, usdmxn AS rate FROM rates_wide), ww_rows AS (
    SELECT *, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day,
           row_number() OVER (PARTITION BY feed, date_trunc('week', date_val)
                              ORDER BY date_val DESC, updated_at DESC, id DESC, rate DESC NULLS LAST) AS rn
    FROM mxn WHERE date_val IS NOT NULL
), wk AS (
    SELECT feed, first_week_day,
           max(CASE WHEN rn = 1 THEN rate END) AS last_val,
           max(rate) AS max_val,
           avg(rate) AS avg_val,
           max(updated_at) AS max_updated_at
    FROM ww_rows GROUP BY feed, first_week_day
), weekly AS (
SELECT c.feed,
       strftime(p.first_week_day, '%Y-%m-%d') || '/' || strftime(c.first_week_day, '%Y-%m-%d') AS week_comparison_text,
       p.first_week_day AS prev_first_week_day,
       c.first_week_day AS curr_first_week_day,
       c.last_val AS curr_last_val,
       p.last_val AS prev_last_val,
       p.last_val - c.last_val AS diff_last_val,
       CASE WHEN p.last_val <> 0 THEN (p.last_val - c.last_val) / p.last_val * 100 END AS percentage_diff_last_val,
       c.max_val AS curr_max_val,
       p.max_val AS prev_max_val,
       p.max_val - c.max_val AS diff_max_val,
       CASE WHEN p.max_val <> 0 THEN (p.max_val - c.max_val) / p.max_val * 100 END AS percentage_diff_max_val,
       c.avg_val AS curr_avg_val,
       p.avg_val AS prev_avg_val,
       p.avg_val - c.avg_val AS diff_avg_val,
       CASE WHEN p.avg_val <> 0 THEN (p.avg_val - c.avg_val) / p.avg_val * 100 END AS percentage_diff_avg_val,
       CASE WHEN p.last_val - c.last_val > 0 THEN 'INCREASE' WHEN p.last_val - c.last_val < 0 THEN 'DECREASE' ELSE 'SAME' END AS slope,
       c.max_updated_at AS last_updated_run,
       TIMESTAMP '2025-02-01 00:00:00' AS run_timestamp
FROM wk AS c JOIN wk AS p ON c.feed = p.feed AND c.first_week_day = p.first_week_day + INTERVAL 7 DAY
), t AS (
    SELECT 'rates_wide' AS model, 'id' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT id FROM rates_wide WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'rates_wide', 'id', 'not_null', (SELECT count(*) FROM rates_wide WHERE id IS NULL)
    UNION ALL SELECT 'rates_wide', 'date_val', 'unique',
           (SELECT count(*) FROM (SELECT feed, date_val FROM rates_wide WHERE date_val IS NOT NULL GROUP BY feed, date_val HAVING count(*) > 1))
    UNION ALL SELECT 'rates_wide', 'date_val', 'not_null', (SELECT count(*) FROM rates_wide WHERE date_val IS NULL)
    UNION ALL SELECT 'weekly_comparison', 'week_comparison_text', 'unique',
           (SELECT count(*) FROM (SELECT feed, week_comparison_text FROM weekly WHERE week_comparison_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
    UNION ALL SELECT 'weekly_comparison', 'week_comparison_text', 'not_null', (SELECT count(*) FROM weekly WHERE week_comparison_text IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
