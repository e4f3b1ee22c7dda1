WITH long AS (
    SELECT id, feed, date_val, upper(pair_column) AS pair, CAST(rate AS DOUBLE) AS rate, updated_at
    FROM (FROM rates_wide UNPIVOT INCLUDE NULLS (rate FOR pair_column IN (COLUMNS('^usd[a-z]{3}$'))))
), ww_rows AS (
    SELECT *, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day,
           row_number() OVER (PARTITION BY feed, pair, date_trunc('week', date_val)
                              ORDER BY date_val DESC, updated_at DESC, id DESC, rate DESC NULLS LAST) AS rn
    FROM long WHERE date_val IS NOT NULL
), wk AS (
    SELECT feed, pair, first_week_day,
           max(CASE WHEN rn = 1 THEN rate END) AS last_val,
           max(rate) AS max_val,
           avg(rate) AS avg_val,
           max(updated_at) AS max_updated_at
    FROM ww_rows GROUP BY feed, pair, first_week_day
)
SELECT c.feed,
       c.pair,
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
FROM wk AS c JOIN wk AS p ON c.feed = p.feed AND c.pair = p.pair AND c.first_week_day = p.first_week_day + INTERVAL 7 DAY
