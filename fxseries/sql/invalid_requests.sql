WITH req0 AS (
    SELECT id, process_name, status, ts_requested, ts_completed,
           additional_info AS raw_info,
           CASE WHEN json_valid(additional_info) THEN additional_info END AS additional_info
    FROM rate_requests WHERE status IN ('Requested', 'Failed')
), req AS (
    SELECT id, process_name, additional_info, status, ts_requested, ts_completed,
           raw_info IS NULL OR regexp_replace(raw_info, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = '' AS is_blank,
           coalesce(json_type(additional_info) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(additional_info) = 'OBJECT' AND json_type(additional_info, '$.dates') = 'ARRAY'
                THEN json_extract_string(additional_info, '$.dates[*]') END AS dates
    FROM req0
), inv AS (
    SELECT id, process_name,
           CASE WHEN is_blank THEN 'missing'
                WHEN NOT is_object THEN 'unparsable'
                WHEN dates IS NULL OR len(dates) = 0 THEN 'no_dates'
                WHEN len(list_filter(dates, lambda d: d IS NULL OR NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(d, 1, 4) <> '0000' AND try_strptime(d, '%Y-%m-%d') IS NOT NULL))) > 0 THEN 'bad_date' END AS reason
    FROM req
)
SELECT id, process_name, reason FROM inv WHERE reason IS NOT NULL
