SELECT a.feed, b.date_val AS prev_date, a.date_val, b.usdmxn AS prev_usdmxn, a.usdmxn,
       round((CASE WHEN b.usdmxn <> 0 THEN (a.usdmxn - b.usdmxn) / b.usdmxn * 100 END)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS prc_change
FROM rates_wide AS a JOIN rates_wide AS b ON a.feed = b.feed AND a.date_val = b.date_val + INTERVAL 1 DAY
