-- Patents, software, research hiring, bid concentration and growth per company up to 2024-03-31.
CREATE OR REPLACE TEMP MACRO mag(u) AS
    list_reduce(list_transform(string_split(u, ''), lambda c: CASE c WHEN '十' THEN 10.0 WHEN '百' THEN 100.0
        WHEN '千' THEN 1000.0 WHEN '万' THEN 10000.0 WHEN '亿' THEN 100000000.0 ELSE 1.0 END), lambda a, b: a * b);
WITH i AS (SELECT * FROM ip_rights WHERE registry_id IS NOT NULL AND pub_date <= DATE '2024-03-31'),
p AS (SELECT registry_id, right_code, bool_or(right_type = '发明专利')::INT AS inv, bool_or(right_type <> '发明专利')::INT AS oth,
             min(pub_date) AS first, bool_and(NOT contains(owner_names, ';'))::INT AS sole
      FROM i WHERE right_type IN ('发明专利', '实用新型', '外观设计') GROUP BY 1, 2),
pf AS (SELECT registry_id, sum(inv) AS inventions, sum(oth) AS other_patents, sum(inv * sole) AS sole_inventions, sum(oth * sole) AS sole_others,
              count(*) FILTER (WHERE first > DATE '2023-03-31') AS recent, count(*) FILTER (WHERE first > DATE '2022-03-31' AND first <= DATE '2023-03-31') AS prior,
              sum(1 / (1 + (DATE '2024-03-31' - first) // 365)) AS weight FROM p GROUP BY 1),
sw AS (SELECT registry_id, count(DISTINCT right_code) AS software FROM i WHERE right_type = '软件著作权' GROUP BY 1),
st AS (SELECT registry_id, sum(headcount(headcount_text)) AS staff FROM (SELECT DISTINCT * FROM job_posts)
       WHERE pub_date <= DATE '2024-03-31' AND clean(education) IN ('本科', '硕士', '博士') GROUP BY 1),
t AS (SELECT registry_id, clean(partner_name) AS partner, replace(trimws(amount_text), ',', '') AS s FROM public_notices
      WHERE notice_type = 'bid_won' AND notice_date > DATE '2023-03-31' AND notice_date <= DATE '2024-03-31'),
u AS (SELECT *, CASE WHEN contains(s, 'USD') THEN 7.0 ELSE 1.0 END AS rate,
             regexp_extract(s, '^(?:人民币|USD)?\s*([0-9]+(?:\.[0-9]+)?)\s*([十百千万亿]{0,2}|million)\s*(?:元|美元)?$', 1) AS num,
             regexp_extract(s, '^(?:人民币|USD)?\s*([0-9]+(?:\.[0-9]+)?)\s*([十百千万亿]{0,2}|million)\s*(?:元|美元)?$', 2) AS unit,
             regexp_extract(s, '^(?:人民币|USD)?\s*数([十百千万亿]{1,2})\s*(?:元|美元)?$', 1) AS vunit FROM t),
b AS (SELECT registry_id, partner, CASE WHEN contains(s, '未披露') THEN 0.0
             WHEN num <> '' THEN CAST(num AS DOUBLE) * (CASE WHEN unit = 'million' THEN 1000000.0 WHEN unit = '' THEN 1.0 ELSE mag(unit) END) * rate
             WHEN vunit <> '' THEN 3.0 * mag(vunit) * rate END AS amount FROM u),
r AS (SELECT *, rank() OVER (PARTITION BY partner ORDER BY amount DESC) AS k FROM b WHERE partner IS NOT NULL AND amount IS NOT NULL),
c AS (SELECT registry_id, coalesce(sum(amount) FILTER (WHERE k <= 5), 0) / nullif(sum(amount), 0) AS concentration FROM r GROUP BY 1),
y AS (SELECT registry_id, year(report_date) AS y, max(revenue) AS v FROM fin_reports
      WHERE month(report_date) = 12 AND day(report_date) = 31 AND isfinite(revenue) AND report_date <= DATE '2024-03-31' GROUP BY 1, 2),
g AS (SELECT a.registry_id, a.v / nullif(b.v, 0) - 1 AS growth FROM y a JOIN y b ON a.registry_id = b.registry_id AND b.y = a.y - 1
      WHERE a.y = (SELECT max(y) FROM y z WHERE z.registry_id = a.registry_id))
SELECT m.registry_id, coalesce(inventions, 0) AS inventions, coalesce(other_patents, 0) AS other_patents, coalesce(sole_inventions, 0) AS sole_inventions,
       coalesce(sole_others, 0) AS sole_others, coalesce(recent, 0) AS recent_patents, (recent - prior) / nullif(prior, 0) AS patent_growth,
       coalesce(weight, 0) AS patent_weight, coalesce(software, 0) AS software, coalesce(staff, 0) AS research_staff,
       concentration AS bid_concentration, growth AS revenue_growth
FROM (SELECT DISTINCT registry_id FROM master('20240331') WHERE registry_id IS NOT NULL) m LEFT JOIN pf USING (registry_id)
LEFT JOIN sw USING (registry_id) LEFT JOIN st USING (registry_id) LEFT JOIN c USING (registry_id) LEFT JOIN g USING (registry_id)
