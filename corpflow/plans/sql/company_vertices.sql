-- Company vertices: the survivor of each code in the run snapshot with an md5 vertex id.
SELECT md5('company|' || corp_code) AS vertex_id, corp_code, registry_id, company_name, province_code, county_code,
       frname, contact_phone
FROM survivors('20240331')
