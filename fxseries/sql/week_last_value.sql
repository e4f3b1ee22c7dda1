WITH cur AS (
    SELECT feed, pair, date_val, rate, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, pair, date_val
                                       ORDER BY updated_at DESC, rate DESC NULLS LAST) AS rn
          FROM daily_quotes)
    WHERE rn = 1
)
SELECT feed, pair, date_val, rate, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day,
       last_value(rate) OVER (PARTITION BY feed, pair, date_trunc('week', date_val) ORDER BY date_val
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_weekly_value
FROM cur
