WITH cur AS (
    SELECT DISTINCT feed, pair, date_val FROM daily_quotes
), nxt AS (
    SELECT a.feed, a.pair, a.date_val AS before_gap,
           (SELECT min(b.date_val) FROM cur AS b
            WHERE b.feed = a.feed AND b.pair = a.pair AND b.date_val > a.date_val) AS after_gap
    FROM cur AS a
)
SELECT feed, pair, CAST(before_gap + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(after_gap - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(after_gap - before_gap - 1 AS INTEGER) AS missing_days
FROM nxt
WHERE after_gap - before_gap > 1
