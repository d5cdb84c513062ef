-- Trailing-twelve-month revenue: latest + previous year end - same date a year earlier (December stands alone).
WITH d AS (SELECT registry_id, report_date, max(revenue) AS revenue FROM fin_reports GROUP BY 1, 2),
l AS (SELECT registry_id, max(report_date) AS latest_date FROM d WHERE revenue IS NOT NULL GROUP BY 1)
SELECT l.registry_id, l.latest_date,
       CASE WHEN month(l.latest_date) = 12 AND day(l.latest_date) = 31 THEN now.revenue
            ELSE now.revenue + ye.revenue - prev.revenue END AS ttm_revenue
FROM l
JOIN d now ON now.registry_id = l.registry_id AND now.report_date = l.latest_date
LEFT JOIN d ye ON ye.registry_id = l.registry_id AND ye.report_date = make_date(year(l.latest_date) - 1, 12, 31)
LEFT JOIN d prev ON prev.registry_id = l.registry_id AND prev.report_date = CAST(l.latest_date - INTERVAL 12 MONTH AS DATE)
