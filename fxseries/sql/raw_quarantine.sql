WITH files0 AS (
    SELECT DISTINCT filename, last_modified, data, regexp_extract(filename, '^landing/([^/]+)/[^/]+\.json$', 1) AS feed
    FROM raw_landing WHERE regexp_matches(filename, '^landing/[^/]+/[^/]+\.json$')
), files AS (
    SELECT filename, last_modified, feed, CASE WHEN json_valid(data) THEN data END AS data,
           coalesce(json_valid(data), false) AS valid
    FROM files0
), checked AS (
    SELECT *,
           CASE WHEN NOT valid THEN 'unparsable'
                WHEN json_type(data) <> 'OBJECT' THEN 'not_object'
                WHEN NOT coalesce(json_type(data, '$.success') = 'BOOLEAN' AND CAST(json_extract(data, '$.success') AS BOOLEAN), false) THEN 'not_success'
                WHEN NOT coalesce(json_type(data, '$.date') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(data, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(json_extract_string(data, '$.date'), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
                WHEN NOT coalesce(json_type(data, '$.quotes') = 'OBJECT', false) THEN 'no_quotes' END AS reason
    FROM files
)
SELECT filename, last_modified, reason FROM checked WHERE reason IS NOT NULL
