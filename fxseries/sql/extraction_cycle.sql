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
), calls AS (
    SELECT DISTINCT process_name, extract_date FROM ds WHERE initial_status <> 'Completed'
), resp AS (
    SELECT DISTINCT process_name, extract_date, attempt, http_status, body, error_message,
           CASE WHEN coalesce(http_status = 200 AND json_type((CASE WHEN json_valid(body) THEN body END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(body) THEN body END), '$.success') = 'BOOLEAN' AND CAST(json_extract((CASE WHEN json_valid(body) THEN body END), '$.success') AS BOOLEAN), false) THEN 'Completed' ELSE 'Failed' END AS status
    FROM api_responses
), fetched AS (
    SELECT c.process_name, c.extract_date, r.http_status, r.body,
           coalesce(r.status, 'Failed') AS status,
           CASE WHEN r.attempt IS NULL THEN 'no response' ELSE r.error_message END AS error_message
    FROM calls AS c LEFT JOIN resp AS r
      ON c.process_name = r.process_name AND c.extract_date = r.extract_date AND r.attempt = 1
), items AS (
    SELECT ds.request_id, ds.process_name, ds.extract_date, ds.initial_status,
           CASE WHEN ds.initial_status = 'Completed' OR f.status = 'Completed' THEN 'Completed' ELSE 'Failed' END AS status,
           f.error_message
    FROM ds LEFT JOIN fetched AS f ON ds.process_name = f.process_name AND ds.extract_date = f.extract_date
), inv AS (
    SELECT id, process_name,
           CASE WHEN is_blank THEN 'missing'
                WHEN NOT is_object THEN 'unparsable'
                WHEN dates IS NULL OR len(dates) = 0 THEN 'no_dates'
                WHEN len(list_filter(dates, lambda d: d IS NULL OR NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(d, 1, 4) <> '0000' AND try_strptime(d, '%Y-%m-%d') IS NOT NULL))) > 0 THEN 'bad_date' END AS reason
    FROM req
), verdicts AS (
    SELECT b.*, CASE WHEN len(b.failed_dates) > 0 OR inv.reason IS NOT NULL THEN 'Failed' ELSE 'Completed' END AS status
    FROM (SELECT r.id AS request_id, r.process_name,
       coalesce(list_sort(list_distinct(list(i.extract_date) FILTER (WHERE i.status = 'Completed'))), CAST([] AS DATE[])) AS completed_dates,
       coalesce(list_sort(list_distinct(list(i.extract_date) FILTER (WHERE i.status = 'Failed'))), CAST([] AS DATE[])) AS failed_dates
FROM req AS r LEFT JOIN items AS i ON r.id = i.request_id
GROUP BY r.id, r.process_name) AS b
    JOIN inv ON inv.id = b.request_id
)
SELECT * FROM items
