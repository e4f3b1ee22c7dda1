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
    SELECT DISTINCT process_name, extract_date, attempt, http_status,
           CASE WHEN coalesce(http_status = 200 AND json_type((CASE WHEN json_valid(body) THEN body END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(body) THEN body END), '$.success') = 'BOOLEAN' AND CAST(json_extract((CASE WHEN json_valid(body) THEN body END), '$.success') AS BOOLEAN), false) THEN 'Completed' ELSE 'Failed' END AS status
    FROM api_responses WHERE attempt BETWEEN 1 AND 3
), a AS (
    SELECT c.process_name, c.extract_date,
           r1.status AS s1, r1.http_status AS h1, r2.status AS s2, r2.http_status AS h2,
           r3.status AS s3, r3.http_status AS h3
    FROM calls AS c
    LEFT JOIN resp AS r1 ON r1.process_name = c.process_name AND r1.extract_date = c.extract_date AND r1.attempt = 1
    LEFT JOIN resp AS r2 ON r2.process_name = c.process_name AND r2.extract_date = c.extract_date AND r2.attempt = 2
    LEFT JOIN resp AS r3 ON r3.process_name = c.process_name AND r3.extract_date = c.extract_date AND r3.attempt = 3
), n AS (
    SELECT *,
           CASE WHEN s1 IS NULL THEN 0 WHEN s1 = 'Completed' OR s2 IS NULL THEN 1
                WHEN s2 = 'Completed' OR s3 IS NULL THEN 2 ELSE 3 END AS attempts
    FROM a
)
SELECT process_name, extract_date, CAST(attempts AS INTEGER) AS attempts,
       CASE WHEN attempts = 1 AND s1 = 'Completed' OR attempts = 2 AND s2 = 'Completed' OR attempts = 3 AND s3 = 'Completed'
            THEN 'Completed' ELSE 'Failed' END AS status,
       CASE attempts WHEN 1 THEN h1 WHEN 2 THEN h2 WHEN 3 THEN h3 END AS last_http_status
FROM n
