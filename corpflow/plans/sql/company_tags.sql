-- Tags of each company by the keywords in its name or in the titles of its rights.
WITH rules(industry, tag, keyword) AS (VALUES
    ('elec', 'soft', '科技'), ('elec', 'circuit', '电子'), ('equip', 'smart', '机械'), ('energy', 'chemical', '化工'),
    ('material', 'textile', '纺织'), ('digital', 'supply', '供应链'), ('digital', 'supply', '物流')),
texts AS (SELECT corp_code, company_name AS text FROM master('20240331')
          UNION ALL SELECT m.corp_code, i.title FROM master('20240331') m JOIN ip_rights i USING (registry_id)),
hits AS (SELECT DISTINCT corp_code, industry, tag FROM texts JOIN rules ON contains(text, keyword))
SELECT m.corp_code, coalesce(list_sort(list_distinct(list(h.tag) FILTER (WHERE h.tag IS NOT NULL))), []) AS tags,
       coalesce(max((industry = 'elec')::INT), 0) AS ind_elec, coalesce(max((industry = 'equip')::INT), 0) AS ind_equip,
       coalesce(max((industry = 'energy')::INT), 0) AS ind_energy, coalesce(max((industry = 'material')::INT), 0) AS ind_material,
       coalesce(max((industry = 'digital')::INT), 0) AS ind_digital
FROM master('20240331') m LEFT JOIN hits h USING (corp_code) GROUP BY m.corp_code
