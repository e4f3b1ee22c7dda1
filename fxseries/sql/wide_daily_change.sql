WITH long AS (
    SELECT id, feed, date_val, upper(pair_column) AS pair, CAST(rate AS DOUBLE) AS rate, updated_at
    FROM (FROM rates_wide UNPIVOT INCLUDE NULLS (rate FOR pair_column IN (COLUMNS('^usd[a-z]{3}$'))))
)
SELECT a.feed, a.pair, b.date_val AS prev_date, a.date_val, b.rate AS prev_rate, a.rate,
       round((CASE WHEN b.rate <> 0 THEN (a.rate - b.rate) / b.rate * 100 END)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS prc_change
FROM long AS a JOIN long AS b
  ON a.feed = b.feed AND a.pair = b.pair AND a.date_val = b.date_val + INTERVAL 1 DAY
