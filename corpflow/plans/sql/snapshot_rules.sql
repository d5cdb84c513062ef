-- The registry snapshot that each rule picks.
WITH s AS (SELECT dt, count(*) AS n FROM corp_registry WHERE dt IS NOT NULL GROUP BY 1)
SELECT 'latest' AS rule, max(dt) AS dt FROM s
UNION ALL SELECT 'nonempty', max(dt) FROM s WHERE n >= 100
UNION ALL SELECT 'before', max(dt) FROM s WHERE dt < '20240331'
UNION ALL SELECT 'month_first', coalesce(min(dt) FILTER (WHERE dt LIKE '202402%'), max(dt)) FROM s
