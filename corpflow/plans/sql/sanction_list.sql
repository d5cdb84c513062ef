-- Survivors with penalty or default (incl. enforcement) records: record count and latest date per category.
WITH r AS (SELECT registry_id, CASE WHEN list_type = 'penalty' THEN 'penalty' ELSE 'default' END AS category, record_date
           FROM adverse_records WHERE registry_id IS NOT NULL AND list_type IN ('penalty', 'default', 'enforcement'))
SELECT s.corp_code, r.category, count(*) AS n_records, max(r.record_date) AS last_date
FROM survivors('20240331') s JOIN r ON r.registry_id = s.registry_id GROUP BY 1, 2
