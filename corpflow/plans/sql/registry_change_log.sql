-- Change log from snapshot 20240229 to 20240331 over name, province, county, representative and phone.
WITH o AS (SELECT * FROM survivors('20240229')), n AS (SELECT * FROM survivors('20240331')),
j AS (
    SELECT coalesce(n.corp_code, o.corp_code) AS uid,
           CASE WHEN o.corp_code IS NULL THEN 2 WHEN n.corp_code IS NULL THEN 1
                WHEN o.company_name IS DISTINCT FROM n.company_name OR o.province_code IS DISTINCT FROM n.province_code
                  OR o.county_code IS DISTINCT FROM n.county_code OR o.frname IS DISTINCT FROM n.frname
                  OR o.contact_phone IS DISTINCT FROM n.contact_phone THEN 0 END AS operator,
           CASE WHEN n.corp_code IS NULL THEN json_object('company_name', o.company_name, 'contact_phone', o.contact_phone,
                     'county_code', o.county_code, 'frname', o.frname, 'province_code', o.province_code)
                ELSE json_object('company_name', n.company_name, 'contact_phone', n.contact_phone,
                     'county_code', n.county_code, 'frname', n.frname, 'province_code', n.province_code) END AS properties
    FROM o FULL JOIN n ON o.corp_code = n.corp_code)
SELECT 'company' AS table_name, uid, CAST(operator AS TINYINT) AS operator, CAST(properties AS VARCHAR) AS properties,
       DATE '2024-03-31' AS change_date
FROM j WHERE operator IS NOT NULL
