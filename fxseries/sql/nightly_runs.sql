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
), night_files AS (
    -- A date is called every night until a reply is usable, so its first usable reply of three is loaded.
    SELECT c.process_name AS feed, 'landing/' || c.process_name || '/' || c.extract_date || '.json' AS filename,
           TIMESTAMP '2025-02-01 00:00:00' + to_days(CAST(min(r.attempt) - 1 AS INTEGER)) AS last_modified,
           arg_min(r.body, r.attempt) AS data
    FROM calls AS c JOIN resp AS r ON c.process_name = r.process_name AND c.extract_date = r.extract_date
    WHERE r.status = 'Completed' AND r.attempt <= 3
    GROUP BY c.process_name, c.extract_date
), files AS (
    SELECT filename, last_modified, feed, CASE WHEN json_valid(data) THEN data END AS data,
           coalesce(json_valid(data), false) AS valid
    FROM night_files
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
), kept AS (
    SELECT * FROM (
        SELECT feed, CAST(strptime(json_extract_string(data, '$.date'), '%Y-%m-%d') AS DATE) AS date_val,
               last_modified, data,
               row_number() OVER (PARTITION BY feed, json_extract_string(data, '$.date'), last_modified
                                  ORDER BY filename DESC) AS rn
        FROM checked WHERE reason IS NULL)
    WHERE rn = 1
), pairs(pair) AS (VALUES ('USDAED'), ('USDAFN'), ('USDALL'), ('USDAMD'), ('USDANG'), ('USDAOA'), ('USDARS'), ('USDAUD'), ('USDAWG'), ('USDAZN'), ('USDBAM'), ('USDBBD'), ('USDBDT'), ('USDBGN'), ('USDBHD'), ('USDBIF'), ('USDBMD'), ('USDBND'), ('USDBOB'), ('USDBRL'), ('USDBSD'), ('USDBTC'), ('USDBTN'), ('USDBWP'), ('USDBYN'), ('USDBYR'), ('USDBZD'), ('USDCAD'), ('USDCDF'), ('USDCHF'), ('USDCLF'), ('USDCLP'), ('USDCNH'), ('USDCNY'), ('USDCOP'), ('USDCRC'), ('USDCUC'), ('USDCUP'), ('USDCVE'), ('USDCZK'), ('USDDJF'), ('USDDKK'), ('USDDOP'), ('USDDZD'), ('USDEGP'), ('USDERN'), ('USDETB'), ('USDEUR'), ('USDFJD'), ('USDFKP'), ('USDGBP'), ('USDGEL'), ('USDGGP'), ('USDGHS'), ('USDGIP'), ('USDGMD'), ('USDGNF'), ('USDGTQ'), ('USDGYD'), ('USDHKD'), ('USDHNL'), ('USDHRK'), ('USDHTG'), ('USDHUF'), ('USDIDR'), ('USDILS'), ('USDIMP'), ('USDINR'), ('USDIQD'), ('USDIRR'), ('USDISK'), ('USDJEP'), ('USDJMD'), ('USDJOD'), ('USDJPY'), ('USDKES'), ('USDKGS'), ('USDKHR'), ('USDKMF'), ('USDKPW'), ('USDKRW'), ('USDKWD'), ('USDKYD'), ('USDKZT'), ('USDLAK'), ('USDLBP'), ('USDLKR'), ('USDLRD'), ('USDLSL'), ('USDLTL'), ('USDLVL'), ('USDLYD'), ('USDMAD'), ('USDMDL'), ('USDMGA'), ('USDMKD'), ('USDMMK'), ('USDMNT'), ('USDMOP'), ('USDMRU'), ('USDMUR'), ('USDMVR'), ('USDMWK'), ('USDMXN'), ('USDMYR'), ('USDMZN'), ('USDNAD'), ('USDNGN'), ('USDNIO'), ('USDNOK'), ('USDNPR'), ('USDNZD'), ('USDOMR'), ('USDPAB'), ('USDPEN'), ('USDPGK'), ('USDPHP'), ('USDPKR'), ('USDPLN'), ('USDPYG'), ('USDQAR'), ('USDRON'), ('USDRSD'), ('USDRUB'), ('USDRWF'), ('USDSAR'), ('USDSBD'), ('USDSCR'), ('USDSDG'), ('USDSEK'), ('USDSGD'), ('USDSHP'), ('USDSLE'), ('USDSLL'), ('USDSOS'), ('USDSRD'), ('USDSTD'), ('USDSVC'), ('USDSYP'), ('USDSZL'), ('USDTHB'), ('USDTJS'), ('USDTMT'), ('USDTND'), ('USDTOP'), ('USDTRY'), ('USDTTD'), ('USDTWD'), ('USDTZS'), ('USDUAH'), ('USDUGX'), ('USDUYU'), ('USDUZS'), ('USDVES'), ('USDVND'), ('USDVUV'), ('USDWST'), ('USDXAF'), ('USDXAG'), ('USDXAU'), ('USDXCD'), ('USDXDR'), ('USDXOF'), ('USDXPF'), ('USDYER'), ('USDZAR'), ('USDZMK'), ('USDZMW'), ('USDZWL')),
incoming AS (
    SELECT k.feed, p.pair, k.date_val,
           CASE WHEN json_type(k.data, '$.quotes.' || p.pair) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract(k.data, '$.quotes.' || p.pair) AS DOUBLE) END AS rate,
           k.last_modified AS updated_at,
           row_number() OVER (PARTITION BY k.feed, p.pair, k.date_val ORDER BY k.last_modified) AS night
    FROM kept AS k CROSS JOIN pairs AS p
    WHERE json_exists(k.data, '$.quotes.' || p.pair)
), rates AS (
    SELECT feed, pair, date_val, rate, updated_at FROM daily_quotes
    UNION ALL
    SELECT feed, pair, date_val, rate, updated_at FROM incoming AS i
    WHERE night = 1 AND NOT EXISTS (SELECT 1 FROM daily_quotes AS q
                                    WHERE q.feed = i.feed AND q.pair = i.pair AND q.date_val = i.date_val)
), cur AS (
    SELECT feed, pair, date_val, rate, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, pair, date_val
                                       ORDER BY updated_at DESC, rate DESC NULLS LAST) AS rn
          FROM rates)
    WHERE rn = 1
), wk_rows AS (
    SELECT *, CAST(date_trunc('week', date_val) AS DATE) AS first_week_day FROM cur
), wk AS (
    SELECT feed, pair, first_week_day,
           arg_max_null(rate, date_val) AS last_val,
           max(rate) AS max_val,
           avg(rate) AS avg_val,
           CAST(count(*) AS BIGINT) AS n_days,
           max(updated_at) AS max_updated_at
    FROM wk_rows GROUP BY feed, pair, first_week_day
)
SELECT c.feed,
       c.pair,
       strftime(p.first_week_day, '%Y-%m-%d') || '/' || strftime(c.first_week_day, '%Y-%m-%d') AS week_comparison_text,
       p.first_week_day AS prev_first_week_day,
       c.first_week_day AS curr_first_week_day,
       c.last_val AS curr_last_val,
       p.last_val AS prev_last_val,
       p.last_val - c.last_val AS diff_last_val,
       CASE WHEN p.last_val <> 0 THEN (p.last_val - c.last_val) / p.last_val * 100 END AS percentage_diff_last_val,
       c.max_val AS curr_max_val,
       p.max_val AS prev_max_val,
       p.max_val - c.max_val AS diff_max_val,
       CASE WHEN p.max_val <> 0 THEN (p.max_val - c.max_val) / p.max_val * 100 END AS percentage_diff_max_val,
       c.avg_val AS curr_avg_val,
       p.avg_val AS prev_avg_val,
       p.avg_val - c.avg_val AS diff_avg_val,
       CASE WHEN p.avg_val <> 0 THEN (p.avg_val - c.avg_val) / p.avg_val * 100 END AS percentage_diff_avg_val,
       CASE WHEN p.last_val - c.last_val > 0 THEN 'INCREASE' WHEN p.last_val - c.last_val < 0 THEN 'DECREASE' ELSE 'SAME' END AS slope,
       c.max_updated_at AS last_updated_run,
       TIMESTAMP '2025-02-01 00:00:00' AS run_timestamp
FROM wk AS c JOIN wk AS p ON c.feed = p.feed AND c.pair = p.pair AND c.first_week_day = p.first_week_day + INTERVAL 7 DAY
