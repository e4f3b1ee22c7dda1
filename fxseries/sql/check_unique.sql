SELECT feed, pair, date_val, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS n_versions, CAST(count(DISTINCT rate) AS BIGINT) AS n_rates
FROM daily_quotes GROUP BY feed, pair, date_val HAVING count(*) >= 2
