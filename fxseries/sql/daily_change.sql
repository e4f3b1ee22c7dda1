WITH cur AS (
    SELECT feed, pair, date_val, rate, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, pair, date_val
                                       ORDER BY updated_at DESC, rate DESC NULLS LAST) AS rn
          FROM daily_quotes)
    WHERE rn = 1
)
SELECT c.feed, c.pair, p.date_val AS prev_date, c.date_val, p.rate AS prev_rate, c.rate,
       round((CASE WHEN p.rate <> 0 THEN (c.rate - p.rate) / p.rate * 100 END)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS prc_change
FROM cur AS c JOIN cur AS p
  ON c.feed = p.feed AND c.pair = p.pair AND c.date_val = p.date_val + INTERVAL 1 DAY
