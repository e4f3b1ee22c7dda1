SELECT DISTINCT filename, date_trunc('millisecond', last_modified) AS last_modified,
       regexp_extract(filename, '^landing/([^/]+)/[^/]+\.json$', 1) AS feed, data
FROM raw_landing WHERE regexp_matches(filename, '^landing/[^/]+/[^/]+\.json$')
