-- Per company and record type, a JSON map of adverse records per month and the total.
WITH c AS (SELECT registry_id, list_type, strftime(record_date, '%Y-%m') AS m, count(*) AS n
           FROM adverse_records WHERE registry_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT registry_id || '|' || list_type AS rowkey, registry_id, list_type,
       CAST(to_json(map(list(m ORDER BY m), list(n ORDER BY m))) AS VARCHAR) AS counts, CAST(sum(n) AS BIGINT) AS total
FROM c GROUP BY registry_id, list_type
