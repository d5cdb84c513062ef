-- Adverse records classified by the first matching keyword, counted per month, province and topic.
WITH t AS (SELECT *, CASE WHEN contains(detail, '未按期申报') THEN 'filing' WHEN contains(detail, '违规结汇') THEN 'fx_settlement'
                          WHEN contains(detail, '逃避外汇监管') THEN 'evasion' WHEN contains(detail, '拖欠货款') THEN 'arrears'
                          WHEN contains(detail, '虚假申报') THEN 'false_report' END AS topic
           FROM adverse_records),
p AS (SELECT registry_id, min(province_code) AS province_code FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', t.record_date) AS DATE) AS month, p.province_code, t.topic,
       count(*) AS n_records, count(DISTINCT t.registry_id) AS n_companies
FROM t LEFT JOIN p USING (registry_id) WHERE t.topic IS NOT NULL GROUP BY 1, 2, 3
