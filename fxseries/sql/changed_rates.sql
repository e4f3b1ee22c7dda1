WITH early AS (SELECT * FROM daily_quotes WHERE updated_at < TIMESTAMP '2024-07-01 00:00:00'),
ecur AS (
    SELECT feed, pair, date_val, rate, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, pair, date_val
                                       ORDER BY updated_at DESC, rate DESC NULLS LAST) AS rn
          FROM early)
    WHERE rn = 1
),
ewk_rows AS (
    SELECT *, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day FROM ecur
), ewk AS (
    SELECT feed, pair, first_week_day,
           arg_max_null(rate, date_val) AS last_val,
           max(rate) AS max_val,
           avg(rate) AS avg_val,
           CAST(count(*) AS BIGINT) AS n_days,
           max(updated_at) AS max_updated_at
    FROM ewk_rows GROUP BY feed, pair, first_week_day
),
target AS (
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
FROM ewk AS c JOIN ewk AS p ON c.feed = p.feed AND c.pair = p.pair AND c.first_week_day = p.first_week_day + INTERVAL 7 DAY
), marks AS (
    SELECT s.feed, s.pair, coalesce(max(t.last_updated_run), TIMESTAMP '1990-01-01 00:00:00') AS mark
    FROM (SELECT DISTINCT feed, pair FROM daily_quotes) AS s
    LEFT JOIN target AS t ON s.feed = t.feed AND s.pair = t.pair
    GROUP BY s.feed, s.pair
)
SELECT q.feed, q.pair, q.date_val, q.rate, q.updated_at, m.mark
FROM daily_quotes AS q JOIN marks AS m ON q.feed = m.feed AND q.pair = m.pair
WHERE q.updated_at >= m.mark
