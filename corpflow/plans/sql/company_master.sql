-- Company master: run-snapshot survivors with organisation code, activity and adverse-list flags.
SELECT corp_code, registry_id, company_name, province_code, org_code, is_active, on_penalty, on_default, on_negative_list
FROM master('20240331')
