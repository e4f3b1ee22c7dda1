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
), rd AS (
    SELECT DISTINCT id AS request_id, process_name, CAST(strptime(d, '%Y-%m-%d') AS DATE) AS extract_date
    FROM (SELECT id, process_name, unnest(dates) AS d FROM req)
    WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(d, 1, 4) <> '0000' AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
), ls AS (
    SELECT process_name, extract_date, bool_or(status = 'Completed') AS done
    FROM extract_ledger GROUP BY process_name, extract_date
), ds AS (
    SELECT rd.request_id, rd.process_name, rd.extract_date,
           CASE WHEN ls.done THEN 'Completed' WHEN ls.done IS NOT NULL THEN 'Failed' ELSE 'Untracked' END AS initial_status
    FROM rd LEFT JOIN ls ON rd.process_name = ls.process_name AND rd.extract_date = ls.extract_date
)
SELECT * FROM ds
