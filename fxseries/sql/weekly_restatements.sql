WITH rows AS (
    SELECT *, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day,
           updated_at >= date_trunc('week', date_val) + INTERVAL 8 DAY AS late
    FROM daily_quotes
), present AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY feed, pair, date_val ORDER BY updated_at DESC, rate DESC NULLS LAST) = 1
), published AS (
    SELECT * FROM rows WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY feed, pair, date_val ORDER BY updated_at DESC, rate DESC NULLS LAST) = 1
), then_week AS (
    SELECT feed, pair, first_week_day, arg_max_null(rate, date_val) AS last_val, max(rate) AS max_val,
           avg(rate) AS avg_val, count(*) AS n_days
    FROM published GROUP BY ALL
), now_week AS (
    SELECT feed, pair, first_week_day, arg_max_null(rate, date_val) AS last_val, max(rate) AS max_val,
           avg(rate) AS avg_val, count(*) AS n_days
    FROM present GROUP BY ALL
), late_week AS (
    SELECT feed, pair, first_week_day, count(*) AS n_late FROM rows WHERE late GROUP BY ALL
)
SELECT feed, pair, first_week_day,
       t.last_val AS published_last_val, t.max_val AS published_max_val, t.avg_val AS published_avg_val,
       coalesce(t.n_days, 0) AS published_n_days,
       n.last_val AS last_val, n.max_val AS max_val, n.avg_val AS avg_val, n.n_days AS n_days, n_late
FROM late_week JOIN now_week n USING (feed, pair, first_week_day)
LEFT JOIN then_week t USING (feed, pair, first_week_day)
