-- Risk scorecard: nineteen features per run-snapshot company (ten adverse-record counts, companies sharing the
-- phone, email and address, degree-1 related companies and those with records, age, capital, inactivity, no valid
-- phone); count features earn 0 / 2.5 / 5 / 7.5 / 10 points by global quartile (0 stays 0), rules add 10 for
-- inactivity, 5 for no valid phone and 5 for an age under one year; the total is stretched at its 70th and 90th
-- percentiles onto 7-60, 60-80 and 80-99; class high from 80, medium from 60, else low.
CREATE OR REPLACE TEMP MACRO pts(x, q) AS CASE WHEN x = 0 THEN 0.0 WHEN x <= q[1] THEN 2.5
    WHEN x <= q[2] THEN 5.0 WHEN x <= q[3] THEN 7.5 ELSE 10.0 END;
CREATE OR REPLACE TEMP MACRO phone(x) AS regexp_replace(regexp_replace(regexp_replace(trimws(x), '^\+86', ''),
    '(转|ext).*$', ''), '[^0-9]', '', 'g');
WITH m AS (SELECT * FROM master('20240331')),
a AS (SELECT registry_id,
             count(*) FILTER (WHERE list_type = 'penalty') AS n_penalty,
             count(*) FILTER (WHERE list_type = 'default') AS n_default,
             count(*) FILTER (WHERE list_type = 'enforcement') AS n_enforcement,
             count(*) FILTER (WHERE list_type = 'court_notice') AS n_court_notice,
             count(*) FILTER (WHERE list_type = 'lost_case') AS n_lost_case,
             count(*) FILTER (WHERE list_type = 'tax_arrears') AS n_tax_arrears,
             count(*) FILTER (WHERE list_type = 'abnormal_operation') AS n_abnormal_operation,
             count(*) FILTER (WHERE list_type = 'negative_list') AS n_negative_list,
             count(*) FILTER (WHERE list_type = 'tax_fraud') AS n_tax_fraud,
             count(*) FILTER (WHERE list_type = 'underground_banking') AS n_underground_banking
      FROM adverse_records WHERE registry_id IS NOT NULL GROUP BY 1),
sv AS (SELECT corp_code, 'contact_phone' AS attr, contact_phone AS v FROM survivors('20240331')
       UNION ALL SELECT corp_code, 'email', email FROM survivors('20240331')
       UNION ALL SELECT corp_code, 'address', address FROM survivors('20240331')),
hv AS (SELECT attr, v, count(DISTINCT corp_code) AS n FROM sv WHERE v IS NOT NULL GROUP BY 1, 2),
sh AS (SELECT sv.corp_code,
              max(hv.n) FILTER (WHERE sv.attr = 'contact_phone') - 1 AS n_shared_contact_phone,
              max(hv.n) FILTER (WHERE sv.attr = 'email') - 1 AS n_shared_email,
              max(hv.n) FILTER (WHERE sv.attr = 'address') - 1 AS n_shared_address
       FROM sv JOIN hv ON hv.attr = sv.attr AND hv.v = sv.v GROUP BY 1),
nb AS (SELECT DISTINCT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
       UNION SELECT DISTINCT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
bad AS (SELECT DISTINCT registry_id FROM adverse_records WHERE registry_id IS NOT NULL),
rel AS (SELECT nb.corp_code, count(*) AS n_related, count(bad.registry_id) AS n_related_adverse
        FROM nb LEFT JOIN bad ON bad.registry_id = nb.k GROUP BY 1),
f AS (SELECT m.corp_code,
             CAST(coalesce(a.n_penalty, 0) AS BIGINT) AS n_penalty, CAST(coalesce(a.n_default, 0) AS BIGINT) AS n_default, CAST(coalesce(a.n_enforcement, 0) AS BIGINT) AS n_enforcement, CAST(coalesce(a.n_court_notice, 0) AS BIGINT) AS n_court_notice, CAST(coalesce(a.n_lost_case, 0) AS BIGINT) AS n_lost_case, CAST(coalesce(a.n_tax_arrears, 0) AS BIGINT) AS n_tax_arrears, CAST(coalesce(a.n_abnormal_operation, 0) AS BIGINT) AS n_abnormal_operation, CAST(coalesce(a.n_negative_list, 0) AS BIGINT) AS n_negative_list, CAST(coalesce(a.n_tax_fraud, 0) AS BIGINT) AS n_tax_fraud, CAST(coalesce(a.n_underground_banking, 0) AS BIGINT) AS n_underground_banking,
             CAST(coalesce(sh.n_shared_contact_phone, 0) AS BIGINT) AS n_shared_contact_phone,
             CAST(coalesce(sh.n_shared_email, 0) AS BIGINT) AS n_shared_email,
             CAST(coalesce(sh.n_shared_address, 0) AS BIGINT) AS n_shared_address,
             CAST(coalesce(rel.n_related, 0) AS BIGINT) AS n_related, CAST(coalesce(rel.n_related_adverse, 0) AS BIGINT) AS n_related_adverse,
             CAST(coalesce(floor(datediff('day', m.found_date, DATE '2024-03-31') / 365), 0) AS BIGINT) AS age_years,
             coalesce(m.reg_capital, 0.0) AS reg_capital, 1 - m.is_active AS inactive,
             CASE WHEN length(phone(m.contact_phone)) > 0
                       AND CASE WHEN phone(m.contact_phone) LIKE '0%' THEN length(phone(m.contact_phone)) BETWEEN 11 AND 15
                                ELSE length(phone(m.contact_phone)) BETWEEN 7 AND 15 END
                       AND NOT regexp_full_match(phone(m.contact_phone), '0+|1+|2+|3+|4+|5+|6+|7+|8+|9+')
                       AND NOT contains(phone(m.contact_phone), '12345678') AND NOT contains(phone(m.contact_phone), '87654321')
                  THEN 0 ELSE 1 END AS no_valid_phone
      FROM m LEFT JOIN a ON a.registry_id = m.registry_id LEFT JOIN sh USING (corp_code) LEFT JOIN rel USING (corp_code)),
q AS (SELECT quantile_cont(n_penalty, [0.25, 0.5, 0.75]) AS q_n_penalty,
             quantile_cont(n_default, [0.25, 0.5, 0.75]) AS q_n_default,
             quantile_cont(n_enforcement, [0.25, 0.5, 0.75]) AS q_n_enforcement,
             quantile_cont(n_court_notice, [0.25, 0.5, 0.75]) AS q_n_court_notice,
             quantile_cont(n_lost_case, [0.25, 0.5, 0.75]) AS q_n_lost_case,
             quantile_cont(n_tax_arrears, [0.25, 0.5, 0.75]) AS q_n_tax_arrears,
             quantile_cont(n_abnormal_operation, [0.25, 0.5, 0.75]) AS q_n_abnormal_operation,
             quantile_cont(n_negative_list, [0.25, 0.5, 0.75]) AS q_n_negative_list,
             quantile_cont(n_tax_fraud, [0.25, 0.5, 0.75]) AS q_n_tax_fraud,
             quantile_cont(n_underground_banking, [0.25, 0.5, 0.75]) AS q_n_underground_banking,
             quantile_cont(n_shared_contact_phone, [0.25, 0.5, 0.75]) AS q_n_shared_contact_phone,
             quantile_cont(n_shared_email, [0.25, 0.5, 0.75]) AS q_n_shared_email,
             quantile_cont(n_shared_address, [0.25, 0.5, 0.75]) AS q_n_shared_address,
             quantile_cont(n_related, [0.25, 0.5, 0.75]) AS q_n_related,
             quantile_cont(n_related_adverse, [0.25, 0.5, 0.75]) AS q_n_related_adverse
      FROM f),
s AS (SELECT f.*, pts(n_penalty, q_n_penalty)
         + pts(n_default, q_n_default)
         + pts(n_enforcement, q_n_enforcement)
         + pts(n_court_notice, q_n_court_notice)
         + pts(n_lost_case, q_n_lost_case)
         + pts(n_tax_arrears, q_n_tax_arrears)
         + pts(n_abnormal_operation, q_n_abnormal_operation)
         + pts(n_negative_list, q_n_negative_list)
         + pts(n_tax_fraud, q_n_tax_fraud)
         + pts(n_underground_banking, q_n_underground_banking)
         + pts(n_shared_contact_phone, q_n_shared_contact_phone)
         + pts(n_shared_email, q_n_shared_email)
         + pts(n_shared_address, q_n_shared_address)
         + pts(n_related, q_n_related)
         + pts(n_related_adverse, q_n_related_adverse)
         + inactive * 10.0 + no_valid_phone * 5.0 + CASE WHEN age_years < 1 THEN 5.0 ELSE 0.0 END AS risk_points
      FROM f, q),
pc AS (SELECT quantile_cont(risk_points, 0.7) AS p70, quantile_cont(risk_points, 0.9) AS p90 FROM s),
g AS (SELECT s.*, CASE WHEN risk_points <= p70 THEN 0 WHEN risk_points < p90 THEN 1 ELSE 2 END AS sg FROM s, pc),
r AS (SELECT *, min(risk_points) OVER (PARTITION BY sg) AS lo, max(risk_points) OVER (PARTITION BY sg) AS hi,
             CASE sg WHEN 0 THEN 7.0 WHEN 1 THEN 60.0 ELSE 80.0 END AS tlo, CASE sg WHEN 0 THEN 60.0 WHEN 1 THEN 80.0 ELSE 99.0 END AS thi
      FROM g),
o AS (SELECT *, CASE WHEN hi = lo THEN tlo ELSE tlo + (risk_points - lo) * (thi - tlo) / (hi - lo) END AS risk_score FROM r)
SELECT corp_code, n_penalty, n_default, n_enforcement, n_court_notice, n_lost_case, n_tax_arrears, n_abnormal_operation, n_negative_list, n_tax_fraud, n_underground_banking, n_shared_contact_phone, n_shared_email, n_shared_address, n_related, n_related_adverse, age_years, reg_capital, inactive, no_valid_phone, risk_points, risk_score,
       CASE WHEN risk_score >= 80 THEN 'high' WHEN risk_score >= 60 THEN 'medium' ELSE 'low' END AS risk_class
FROM o
