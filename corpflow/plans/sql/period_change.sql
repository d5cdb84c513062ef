-- Report-on-report revenue change per company (revenue per date is the maximum over restatements).
WITH d AS (SELECT registry_id, report_date, max(revenue) AS revenue FROM fin_reports GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY registry_id ORDER BY report_date) AS prev FROM d)
SELECT registry_id, report_date, revenue, prev, revenue - prev AS delta,
       CASE WHEN prev <> 0 THEN (revenue - prev) / prev END AS rel,
       CASE WHEN revenue - prev > 0 THEN 'up' WHEN revenue - prev < 0 THEN 'down' WHEN revenue - prev = 0 THEN 'flat' END AS trend
FROM l
