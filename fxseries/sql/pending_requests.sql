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
)
SELECT id, process_name, status, dates FROM req
