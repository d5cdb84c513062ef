-- Per run-snapshot company: last-year headcount of its '<city>分公司' branches minus its own, four quarter-on-quarter
-- hiring growth rates ending 2024-03-31, the capital change since 20240229 and the change in degree-1 related
-- companies alive in the two snapshots.
CREATE OR REPLACE TEMP MACRO qgrowth(r, p) AS CASE WHEN p > 0 THEN (r - p) / p WHEN r > 0 THEN 1.0 ELSE 0.0 END;
WITH s AS (SELECT * FROM survivors('20240331')),
posts AS (SELECT *, headcount(headcount_text) AS heads FROM (SELECT DISTINCT * FROM job_posts)),
yr AS (SELECT * FROM posts WHERE pub_date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31'),
head AS (SELECT registry_id, sum(heads) AS head_heads FROM yr WHERE registry_id IS NOT NULL
         AND NOT coalesce(ends_with(trim(company_name), city || '分公司'), false) GROUP BY 1),
branch AS (SELECT substr(trim(company_name), 1, length(trim(company_name)) - length(city) - 3) AS company_name,
                  sum(heads) AS branch_heads
           FROM yr WHERE ends_with(trimws(company_name), city || '分公司') GROUP BY 1),
q AS (SELECT registry_id,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2023-12-31' AND pub_date <= DATE '2024-03-31'), 0) AS q0,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2023-09-30' AND pub_date <= DATE '2023-12-31'), 0) AS q1,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2023-06-30' AND pub_date <= DATE '2023-09-30'), 0) AS q2,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2023-03-31' AND pub_date <= DATE '2023-06-30'), 0) AS q3,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2022-12-31' AND pub_date <= DATE '2023-03-31'), 0) AS q4
      FROM posts WHERE registry_id IS NOT NULL GROUP BY 1),
cap AS (SELECT corp_code, reg_capital AS cap_prev FROM survivors('20240229')),
nb AS (SELECT DISTINCT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
       UNION SELECT DISTINCT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
o AS (SELECT DISTINCT registry_id FROM corp_registry WHERE dt = '20240229'),
w AS (SELECT DISTINCT registry_id FROM corp_registry WHERE dt = '20240331'),
rc AS (SELECT nb.corp_code, count(w.registry_id) - count(o.registry_id) AS related_change
       FROM nb LEFT JOIN o ON o.registry_id = nb.k LEFT JOIN w ON w.registry_id = nb.k GROUP BY 1)
SELECT s.corp_code, CAST(coalesce(branch.branch_heads, 0) - coalesce(head.head_heads, 0) AS BIGINT) AS branch_minus_head,
       coalesce(qgrowth(q.q0, q.q1), 0.0) AS growth_q1, coalesce(qgrowth(q.q1, q.q2), 0.0) AS growth_q2,
       coalesce(qgrowth(q.q2, q.q3), 0.0) AS growth_q3, coalesce(qgrowth(q.q3, q.q4), 0.0) AS growth_q4,
       s.reg_capital - cap.cap_prev AS capital_change, CAST(coalesce(rc.related_change, 0) AS BIGINT) AS related_change
FROM s LEFT JOIN head ON head.registry_id = s.registry_id LEFT JOIN branch ON branch.company_name = s.company_name
LEFT JOIN q ON q.registry_id = s.registry_id LEFT JOIN cap ON cap.corp_code = s.corp_code LEFT JOIN rc ON rc.corp_code = s.corp_code
