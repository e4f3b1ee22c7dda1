WITH long AS (
    SELECT id, feed, date_val, upper(pair_column) AS pair, CAST(rate AS DOUBLE) AS rate, updated_at
    FROM (FROM rates_wide UNPIVOT INCLUDE NULLS (rate FOR pair_column IN (COLUMNS('^usd[a-z]{3}$'))))
)
SELECT id, feed, date_val, pair, rate, updated_at FROM long
