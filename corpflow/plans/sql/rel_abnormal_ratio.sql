-- Share of degree-1 company neighbours whose key has any adverse record.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
n AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
      UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
agg AS (SELECT corp_code, CAST(count(*) FILTER (WHERE k IN (SELECT registry_id FROM adverse_records WHERE registry_id IS NOT NULL)) AS DOUBLE) / count(*) AS v
        FROM n GROUP BY 1)
SELECT s.corp_code, agg.v AS rel_abnormal_ratio FROM spine s LEFT JOIN agg USING (corp_code)
