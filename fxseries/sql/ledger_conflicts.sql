SELECT process_name, extract_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests,
       list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM extract_ledger GROUP BY process_name, extract_date HAVING count(*) >= 2
