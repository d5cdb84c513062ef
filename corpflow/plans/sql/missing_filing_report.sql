-- Active survivors founded before 2023-12-31 (or undated) without a 2023 year-end report, per province and status.
SELECT m.province_code, m.status, count(DISTINCT m.corp_code) AS n_missing
FROM master('20240331') m
WHERE m.is_active = 1 AND (m.found_date IS NULL OR m.found_date < DATE '2023-12-31')
  AND NOT EXISTS (SELECT 1 FROM fin_reports f WHERE f.registry_id = m.registry_id AND f.report_date = DATE '2023-12-31')
GROUP BY 1, 2
