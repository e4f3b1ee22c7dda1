WITH cur AS (
    SELECT feed, pair, date_val, rate, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, pair, date_val
                                       ORDER BY updated_at DESC, rate DESC NULLS LAST) AS rn
          FROM daily_quotes)
    WHERE rn = 1
), wk_rows AS (
    SELECT *, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day FROM cur
), wk AS (
    SELECT feed, pair, first_week_day,
           arg_max_null(rate, date_val) AS last_val,
           max(rate) AS max_val,
           avg(rate) AS avg_val,
           CAST(count(*) AS BIGINT) AS n_days,
           max(updated_at) AS max_updated_at
    FROM wk_rows GROUP BY feed, pair, first_week_day
)
SELECT * FROM wk
