SELECT process_name, extract_date, attempt,
       CASE WHEN coalesce(http_status = 200 AND json_type((CASE WHEN json_valid(body) THEN body END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(body) THEN body END), '$.success') = 'BOOLEAN' AND CAST(json_extract((CASE WHEN json_valid(body) THEN body END), '$.success') AS BOOLEAN), false) THEN 'Completed' ELSE 'Failed' END AS status
FROM api_responses
