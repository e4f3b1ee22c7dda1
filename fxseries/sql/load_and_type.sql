WITH files0 AS (
    SELECT DISTINCT filename, date_trunc('millisecond', last_modified) AS last_modified, data, regexp_extract(filename, '^landing/([^/]+)/[^/]+\.json$', 1) AS feed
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
), kept AS (
    SELECT * FROM (
        SELECT feed, CAST(strptime(json_extract_string(data, '$.date'), '%Y-%m-%d') AS DATE) AS date_val,
               last_modified, filename, data,
               row_number() OVER (PARTITION BY feed, json_extract_string(data, '$.date')
                                  ORDER BY last_modified DESC, filename DESC) AS rn
        FROM checked WHERE reason IS NULL)
    WHERE rn = 1
), pairs(pair) AS (VALUES ('USDAED'), ('USDAFN'), ('USDALL'), ('USDAMD'), ('USDANG'), ('USDAOA'), ('USDARS'), ('USDAUD'), ('USDAWG'), ('USDAZN'), ('USDBAM'), ('USDBBD'), ('USDBDT'), ('USDBGN'), ('USDBHD'), ('USDBIF'), ('USDBMD'), ('USDBND'), ('USDBOB'), ('USDBRL'), ('USDBSD'), ('USDBTC'), ('USDBTN'), ('USDBWP'), ('USDBYN'), ('USDBYR'), ('USDBZD'), ('USDCAD'), ('USDCDF'), ('USDCHF'), ('USDCLF'), ('USDCLP'), ('USDCNH'), ('USDCNY'), ('USDCOP'), ('USDCRC'), ('USDCUC'), ('USDCUP'), ('USDCVE'), ('USDCZK'), ('USDDJF'), ('USDDKK'), ('USDDOP'), ('USDDZD'), ('USDEGP'), ('USDERN'), ('USDETB'), ('USDEUR'), ('USDFJD'), ('USDFKP'), ('USDGBP'), ('USDGEL'), ('USDGGP'), ('USDGHS'), ('USDGIP'), ('USDGMD'), ('USDGNF'), ('USDGTQ'), ('USDGYD'), ('USDHKD'), ('USDHNL'), ('USDHRK'), ('USDHTG'), ('USDHUF'), ('USDIDR'), ('USDILS'), ('USDIMP'), ('USDINR'), ('USDIQD'), ('USDIRR'), ('USDISK'), ('USDJEP'), ('USDJMD'), ('USDJOD'), ('USDJPY'), ('USDKES'), ('USDKGS'), ('USDKHR'), ('USDKMF'), ('USDKPW'), ('USDKRW'), ('USDKWD'), ('USDKYD'), ('USDKZT'), ('USDLAK'), ('USDLBP'), ('USDLKR'), ('USDLRD'), ('USDLSL'), ('USDLTL'), ('USDLVL'), ('USDLYD'), ('USDMAD'), ('USDMDL'), ('USDMGA'), ('USDMKD'), ('USDMMK'), ('USDMNT'), ('USDMOP'), ('USDMRU'), ('USDMUR'), ('USDMVR'), ('USDMWK'), ('USDMXN'), ('USDMYR'), ('USDMZN'), ('USDNAD'), ('USDNGN'), ('USDNIO'), ('USDNOK'), ('USDNPR'), ('USDNZD'), ('USDOMR'), ('USDPAB'), ('USDPEN'), ('USDPGK'), ('USDPHP'), ('USDPKR'), ('USDPLN'), ('USDPYG'), ('USDQAR'), ('USDRON'), ('USDRSD'), ('USDRUB'), ('USDRWF'), ('USDSAR'), ('USDSBD'), ('USDSCR'), ('USDSDG'), ('USDSEK'), ('USDSGD'), ('USDSHP'), ('USDSLE'), ('USDSLL'), ('USDSOS'), ('USDSRD'), ('USDSTD'), ('USDSVC'), ('USDSYP'), ('USDSZL'), ('USDTHB'), ('USDTJS'), ('USDTMT'), ('USDTND'), ('USDTOP'), ('USDTRY'), ('USDTTD'), ('USDTWD'), ('USDTZS'), ('USDUAH'), ('USDUGX'), ('USDUYU'), ('USDUZS'), ('USDVES'), ('USDVND'), ('USDVUV'), ('USDWST'), ('USDXAF'), ('USDXAG'), ('USDXAU'), ('USDXCD'), ('USDXDR'), ('USDXOF'), ('USDXPF'), ('USDYER'), ('USDZAR'), ('USDZMK'), ('USDZMW'), ('USDZWL')),
incoming AS (
    SELECT k.feed, p.pair, k.date_val,
           CASE WHEN json_type(k.data, '$.quotes.' || p.pair) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract(k.data, '$.quotes.' || p.pair) AS DOUBLE) END AS rate,
           k.last_modified AS updated_at
    FROM kept AS k CROSS JOIN pairs AS p
)
SELECT feed, pair, date_val, rate, updated_at FROM daily_quotes
UNION ALL
SELECT i.feed, i.pair, i.date_val, i.rate, i.updated_at FROM incoming AS i
WHERE NOT EXISTS (SELECT 1 FROM daily_quotes AS q WHERE q.feed = i.feed AND q.pair = i.pair AND q.date_val = i.date_val)
