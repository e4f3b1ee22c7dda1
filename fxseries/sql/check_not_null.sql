WITH n AS (
SELECT 'id' AS column_name, CAST(count(*) - count(id) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'feed' AS column_name, CAST(count(*) - count(feed) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'date_val' AS column_name, CAST(count(*) - count(date_val) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdaed' AS column_name, CAST(count(*) - count(usdaed) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdafn' AS column_name, CAST(count(*) - count(usdafn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdall' AS column_name, CAST(count(*) - count(usdall) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdamd' AS column_name, CAST(count(*) - count(usdamd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdang' AS column_name, CAST(count(*) - count(usdang) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdaoa' AS column_name, CAST(count(*) - count(usdaoa) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdars' AS column_name, CAST(count(*) - count(usdars) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdaud' AS column_name, CAST(count(*) - count(usdaud) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdawg' AS column_name, CAST(count(*) - count(usdawg) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdazn' AS column_name, CAST(count(*) - count(usdazn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbam' AS column_name, CAST(count(*) - count(usdbam) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbbd' AS column_name, CAST(count(*) - count(usdbbd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbdt' AS column_name, CAST(count(*) - count(usdbdt) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbgn' AS column_name, CAST(count(*) - count(usdbgn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbhd' AS column_name, CAST(count(*) - count(usdbhd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbif' AS column_name, CAST(count(*) - count(usdbif) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbmd' AS column_name, CAST(count(*) - count(usdbmd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbnd' AS column_name, CAST(count(*) - count(usdbnd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbob' AS column_name, CAST(count(*) - count(usdbob) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbrl' AS column_name, CAST(count(*) - count(usdbrl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbsd' AS column_name, CAST(count(*) - count(usdbsd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbtc' AS column_name, CAST(count(*) - count(usdbtc) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbtn' AS column_name, CAST(count(*) - count(usdbtn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbwp' AS column_name, CAST(count(*) - count(usdbwp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbyn' AS column_name, CAST(count(*) - count(usdbyn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbyr' AS column_name, CAST(count(*) - count(usdbyr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdbzd' AS column_name, CAST(count(*) - count(usdbzd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcad' AS column_name, CAST(count(*) - count(usdcad) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcdf' AS column_name, CAST(count(*) - count(usdcdf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdchf' AS column_name, CAST(count(*) - count(usdchf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdclf' AS column_name, CAST(count(*) - count(usdclf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdclp' AS column_name, CAST(count(*) - count(usdclp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcnh' AS column_name, CAST(count(*) - count(usdcnh) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcny' AS column_name, CAST(count(*) - count(usdcny) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcop' AS column_name, CAST(count(*) - count(usdcop) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcrc' AS column_name, CAST(count(*) - count(usdcrc) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcuc' AS column_name, CAST(count(*) - count(usdcuc) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcup' AS column_name, CAST(count(*) - count(usdcup) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdcve' AS column_name, CAST(count(*) - count(usdcve) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdczk' AS column_name, CAST(count(*) - count(usdczk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usddjf' AS column_name, CAST(count(*) - count(usddjf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usddkk' AS column_name, CAST(count(*) - count(usddkk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usddop' AS column_name, CAST(count(*) - count(usddop) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usddzd' AS column_name, CAST(count(*) - count(usddzd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdegp' AS column_name, CAST(count(*) - count(usdegp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdern' AS column_name, CAST(count(*) - count(usdern) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdetb' AS column_name, CAST(count(*) - count(usdetb) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdeur' AS column_name, CAST(count(*) - count(usdeur) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdfjd' AS column_name, CAST(count(*) - count(usdfjd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdfkp' AS column_name, CAST(count(*) - count(usdfkp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgbp' AS column_name, CAST(count(*) - count(usdgbp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgel' AS column_name, CAST(count(*) - count(usdgel) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdggp' AS column_name, CAST(count(*) - count(usdggp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdghs' AS column_name, CAST(count(*) - count(usdghs) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgip' AS column_name, CAST(count(*) - count(usdgip) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgmd' AS column_name, CAST(count(*) - count(usdgmd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgnf' AS column_name, CAST(count(*) - count(usdgnf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgtq' AS column_name, CAST(count(*) - count(usdgtq) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdgyd' AS column_name, CAST(count(*) - count(usdgyd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdhkd' AS column_name, CAST(count(*) - count(usdhkd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdhnl' AS column_name, CAST(count(*) - count(usdhnl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdhrk' AS column_name, CAST(count(*) - count(usdhrk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdhtg' AS column_name, CAST(count(*) - count(usdhtg) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdhuf' AS column_name, CAST(count(*) - count(usdhuf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdidr' AS column_name, CAST(count(*) - count(usdidr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdils' AS column_name, CAST(count(*) - count(usdils) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdimp' AS column_name, CAST(count(*) - count(usdimp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdinr' AS column_name, CAST(count(*) - count(usdinr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdiqd' AS column_name, CAST(count(*) - count(usdiqd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdirr' AS column_name, CAST(count(*) - count(usdirr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdisk' AS column_name, CAST(count(*) - count(usdisk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdjep' AS column_name, CAST(count(*) - count(usdjep) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdjmd' AS column_name, CAST(count(*) - count(usdjmd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdjod' AS column_name, CAST(count(*) - count(usdjod) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdjpy' AS column_name, CAST(count(*) - count(usdjpy) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkes' AS column_name, CAST(count(*) - count(usdkes) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkgs' AS column_name, CAST(count(*) - count(usdkgs) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkhr' AS column_name, CAST(count(*) - count(usdkhr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkmf' AS column_name, CAST(count(*) - count(usdkmf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkpw' AS column_name, CAST(count(*) - count(usdkpw) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkrw' AS column_name, CAST(count(*) - count(usdkrw) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkwd' AS column_name, CAST(count(*) - count(usdkwd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkyd' AS column_name, CAST(count(*) - count(usdkyd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdkzt' AS column_name, CAST(count(*) - count(usdkzt) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlak' AS column_name, CAST(count(*) - count(usdlak) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlbp' AS column_name, CAST(count(*) - count(usdlbp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlkr' AS column_name, CAST(count(*) - count(usdlkr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlrd' AS column_name, CAST(count(*) - count(usdlrd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlsl' AS column_name, CAST(count(*) - count(usdlsl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdltl' AS column_name, CAST(count(*) - count(usdltl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlvl' AS column_name, CAST(count(*) - count(usdlvl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdlyd' AS column_name, CAST(count(*) - count(usdlyd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmad' AS column_name, CAST(count(*) - count(usdmad) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmdl' AS column_name, CAST(count(*) - count(usdmdl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmga' AS column_name, CAST(count(*) - count(usdmga) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmkd' AS column_name, CAST(count(*) - count(usdmkd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmmk' AS column_name, CAST(count(*) - count(usdmmk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmnt' AS column_name, CAST(count(*) - count(usdmnt) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmop' AS column_name, CAST(count(*) - count(usdmop) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmru' AS column_name, CAST(count(*) - count(usdmru) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmur' AS column_name, CAST(count(*) - count(usdmur) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmvr' AS column_name, CAST(count(*) - count(usdmvr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmwk' AS column_name, CAST(count(*) - count(usdmwk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmxn' AS column_name, CAST(count(*) - count(usdmxn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmyr' AS column_name, CAST(count(*) - count(usdmyr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdmzn' AS column_name, CAST(count(*) - count(usdmzn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdnad' AS column_name, CAST(count(*) - count(usdnad) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdngn' AS column_name, CAST(count(*) - count(usdngn) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdnio' AS column_name, CAST(count(*) - count(usdnio) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdnok' AS column_name, CAST(count(*) - count(usdnok) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdnpr' AS column_name, CAST(count(*) - count(usdnpr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdnzd' AS column_name, CAST(count(*) - count(usdnzd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdomr' AS column_name, CAST(count(*) - count(usdomr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdpab' AS column_name, CAST(count(*) - count(usdpab) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdpen' AS column_name, CAST(count(*) - count(usdpen) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdpgk' AS column_name, CAST(count(*) - count(usdpgk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdphp' AS column_name, CAST(count(*) - count(usdphp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdpkr' AS column_name, CAST(count(*) - count(usdpkr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdpln' AS column_name, CAST(count(*) - count(usdpln) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdpyg' AS column_name, CAST(count(*) - count(usdpyg) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdqar' AS column_name, CAST(count(*) - count(usdqar) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdron' AS column_name, CAST(count(*) - count(usdron) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdrsd' AS column_name, CAST(count(*) - count(usdrsd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdrub' AS column_name, CAST(count(*) - count(usdrub) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdrwf' AS column_name, CAST(count(*) - count(usdrwf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsar' AS column_name, CAST(count(*) - count(usdsar) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsbd' AS column_name, CAST(count(*) - count(usdsbd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdscr' AS column_name, CAST(count(*) - count(usdscr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsdg' AS column_name, CAST(count(*) - count(usdsdg) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsek' AS column_name, CAST(count(*) - count(usdsek) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsgd' AS column_name, CAST(count(*) - count(usdsgd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdshp' AS column_name, CAST(count(*) - count(usdshp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsle' AS column_name, CAST(count(*) - count(usdsle) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsll' AS column_name, CAST(count(*) - count(usdsll) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsos' AS column_name, CAST(count(*) - count(usdsos) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsrd' AS column_name, CAST(count(*) - count(usdsrd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdstd' AS column_name, CAST(count(*) - count(usdstd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsvc' AS column_name, CAST(count(*) - count(usdsvc) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdsyp' AS column_name, CAST(count(*) - count(usdsyp) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdszl' AS column_name, CAST(count(*) - count(usdszl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdthb' AS column_name, CAST(count(*) - count(usdthb) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtjs' AS column_name, CAST(count(*) - count(usdtjs) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtmt' AS column_name, CAST(count(*) - count(usdtmt) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtnd' AS column_name, CAST(count(*) - count(usdtnd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtop' AS column_name, CAST(count(*) - count(usdtop) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtry' AS column_name, CAST(count(*) - count(usdtry) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdttd' AS column_name, CAST(count(*) - count(usdttd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtwd' AS column_name, CAST(count(*) - count(usdtwd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdtzs' AS column_name, CAST(count(*) - count(usdtzs) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usduah' AS column_name, CAST(count(*) - count(usduah) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdugx' AS column_name, CAST(count(*) - count(usdugx) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usduyu' AS column_name, CAST(count(*) - count(usduyu) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usduzs' AS column_name, CAST(count(*) - count(usduzs) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdves' AS column_name, CAST(count(*) - count(usdves) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdvnd' AS column_name, CAST(count(*) - count(usdvnd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdvuv' AS column_name, CAST(count(*) - count(usdvuv) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdwst' AS column_name, CAST(count(*) - count(usdwst) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxaf' AS column_name, CAST(count(*) - count(usdxaf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxag' AS column_name, CAST(count(*) - count(usdxag) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxau' AS column_name, CAST(count(*) - count(usdxau) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxcd' AS column_name, CAST(count(*) - count(usdxcd) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxdr' AS column_name, CAST(count(*) - count(usdxdr) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxof' AS column_name, CAST(count(*) - count(usdxof) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdxpf' AS column_name, CAST(count(*) - count(usdxpf) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdyer' AS column_name, CAST(count(*) - count(usdyer) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdzar' AS column_name, CAST(count(*) - count(usdzar) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdzmk' AS column_name, CAST(count(*) - count(usdzmk) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdzmw' AS column_name, CAST(count(*) - count(usdzmw) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'usdzwl' AS column_name, CAST(count(*) - count(usdzwl) AS BIGINT) AS null_count FROM rates_wide
UNION ALL SELECT 'updated_at' AS column_name, CAST(count(*) - count(updated_at) AS BIGINT) AS null_count FROM rates_wide
)
SELECT column_name, null_count, CASE WHEN null_count = 0 THEN 'pass' ELSE 'fail' END AS status FROM n
