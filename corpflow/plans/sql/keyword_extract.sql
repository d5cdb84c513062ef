-- Adverse records of province-44 companies whose detail contains a keyword, one row per keyword.
WITH cohort AS (SELECT DISTINCT registry_id FROM corp_registry WHERE dt = '20240331' AND province_code = '44' AND registry_id IS NOT NULL),
k AS (SELECT unnest(['虚假申报', '违规结汇']) AS keyword)
SELECT a.record_id, k.keyword, a.registry_id, a.list_type, a.record_date, a.detail
FROM adverse_records a JOIN k ON contains(a.detail, k.keyword)
WHERE a.registry_id IN (SELECT registry_id FROM cohort)
