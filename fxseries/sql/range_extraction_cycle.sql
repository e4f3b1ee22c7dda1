WITH rr AS (
    SELECT request_id, upper(regexp_replace(base_currency, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS base_currency,
           upper(regexp_replace(target_currency, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS target_currency,
           start_date, end_date, status
    FROM range_requests
), rr_reason AS (
    SELECT *, CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_date'
                   WHEN start_date > end_date THEN 'reversed'
                   WHEN base_currency IS NULL OR target_currency IS NULL
                        OR NOT regexp_full_match(base_currency, '[A-Z]{3}')
                        OR NOT regexp_full_match(target_currency, '[A-Z]{3}')
                        OR base_currency = target_currency THEN 'bad_currency' END AS reason
    FROM rr
), days AS (
    SELECT request_id, CAST(d AS DATE) AS extract_date
    FROM rr_reason, generate_series(start_date, end_date, INTERVAL 1 DAY) AS g(d)
    WHERE reason IS NULL AND status IN ('Requested', 'Failed')
)
SELECT request_id, extract_date,
       CASE WHEN day(extract_date) IN (10, 20, 30) THEN 'failure' ELSE 'success' END AS status,
       CASE day(extract_date) WHEN 10 THEN 'HTTP 500' WHEN 20 THEN 'unusable reply'
            WHEN 30 THEN 'connection reset by stand-in service' END AS error_message
FROM days
