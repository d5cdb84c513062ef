-- 1 when a registry id of the company's run-snapshot rows has an adverse record of the listed types.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
hit AS (SELECT DISTINCT c.corp_code FROM corp_registry c JOIN adverse_records a ON a.registry_id = c.registry_id
        WHERE c.dt = '20240331' AND a.list_type IN ('penalty','enforcement','default','court_notice','lost_case','tax_arrears'))
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS black_abnormal
FROM spine s LEFT JOIN hit USING (corp_code)
