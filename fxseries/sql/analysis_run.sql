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
           -- The exact sum in units of 1e-12, so that halves of means are found exactly.
           sum((rate::VARCHAR::DECIMAL(22,12) * 1000000000000::DECIMAL(13,0))::HUGEINT)::HUGEINT AS units,
           count(rate)::HUGEINT AS n,
           max(updated_at) AS max_updated_at
    FROM ww_rows GROUP BY feed, first_week_day
), cmp AS (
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
       c.units AS cu, c.n AS cn, p.units AS pu, p.n AS pn,
       c.avg_val AS curr_avg_val,
       p.avg_val AS prev_avg_val,
       p.avg_val - c.avg_val AS diff_avg_val,
       CASE WHEN p.avg_val <> 0 THEN (p.avg_val - c.avg_val) / p.avg_val * 100 END AS percentage_diff_avg_val,
       CASE WHEN p.last_val - c.last_val > 0 THEN 'INCREASE' WHEN p.last_val - c.last_val < 0 THEN 'DECREASE' ELSE 'SAME' END AS slope,
       c.max_updated_at AS last_updated_run,
       TIMESTAMP '2025-02-01 00:00:00' AS run_timestamp
FROM wk AS c JOIN wk AS p ON c.feed = p.feed AND c.first_week_day = p.first_week_day + INTERVAL 7 DAY
)
SELECT feed, week_comparison_text, prev_first_week_day, curr_first_week_day,
       round((curr_last_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS curr_last_val,
       round((prev_last_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS prev_last_val,
       round((diff_last_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS diff_last_val,
       round((percentage_diff_last_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS percentage_diff_last_val,
       round((curr_max_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS curr_max_val,
       round((prev_max_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS prev_max_val,
       round((diff_max_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS diff_max_val,
       round((percentage_diff_max_val)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS percentage_diff_max_val,
       (sign(cu) * ((200 * abs(cu) + abs((1000000000000::HUGEINT * cn))) // (2 * abs((1000000000000::HUGEINT * cn)))) / 100.0)::DOUBLE AS curr_avg_val,
       (sign(pu) * ((200 * abs(pu) + abs((1000000000000::HUGEINT * pn))) // (2 * abs((1000000000000::HUGEINT * pn)))) / 100.0)::DOUBLE AS prev_avg_val,
       (sign((pu * cn - cu * pn)) * ((200 * abs((pu * cn - cu * pn)) + abs((1000000000000::HUGEINT * cn * pn))) // (2 * abs((1000000000000::HUGEINT * cn * pn)))) / 100.0)::DOUBLE AS diff_avg_val,
       (sign((100 * (pu * cn - cu * pn))) * ((200 * abs((100 * (pu * cn - cu * pn))) + abs((pu * cn))) // (2 * abs((pu * cn)))) / 100.0)::DOUBLE AS percentage_diff_avg_val,
       slope
FROM cmp
ORDER BY feed, prev_first_week_day
