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
)
SELECT request_id, reason FROM rr_reason WHERE reason IS NOT NULL
