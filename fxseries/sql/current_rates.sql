WITH cur AS (
    SELECT feed, pair, date_val, rate, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, pair, date_val
                                       ORDER BY updated_at DESC, rate DESC NULLS LAST) AS rn
          FROM daily_quotes)
    WHERE rn = 1
)
SELECT * FROM cur
