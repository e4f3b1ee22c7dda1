WITH cur AS (
    SELECT pair, date_val, rate FROM daily_quotes
    QUALIFY row_number() OVER (PARTITION BY feed, pair, date_val ORDER BY updated_at DESC, rate DESC NULLS LAST) = 1
), usd AS (
    SELECT pair, date_val, avg(rate) AS rate FROM cur WHERE rate > 0 AND isfinite(rate) GROUP BY ALL
), rr AS (
    SELECT request_id, upper(regexp_replace(base_currency, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS base_currency,
           upper(regexp_replace(target_currency, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS target_currency,
           start_date, end_date
    FROM range_requests
), days AS (
    SELECT request_id, base_currency, target_currency, CAST(d AS DATE) AS extract_date
    FROM rr, generate_series(start_date, end_date, INTERVAL 1 DAY) AS g(d)
    WHERE regexp_full_match(base_currency, '[A-Z]{3}') AND regexp_full_match(target_currency, '[A-Z]{3}')
          AND base_currency <> target_currency
)
SELECT request_id, base_currency, target_currency, extract_date,
       CASE WHEN target_currency = 'USD' THEN 1 ELSE t.rate END
       / CASE WHEN base_currency = 'USD' THEN 1 ELSE b.rate END AS rate
FROM days
LEFT JOIN usd t ON t.pair = 'USD' || target_currency AND t.date_val = extract_date
LEFT JOIN usd b ON b.pair = 'USD' || base_currency AND b.date_val = extract_date
