-- Per company, adverse records as a nested JSON map by year and record type.
WITH r AS (SELECT registry_id, strftime(record_date, '%Y') AS y,
                  CASE WHEN clean(list_type) IS NULL THEN 'other' ELSE list_type END AS t
           FROM adverse_records WHERE registry_id IS NOT NULL),
c AS (SELECT registry_id, y, t, count(*) AS n FROM r GROUP BY 1, 2, 3),
yy AS (SELECT registry_id, y, map(list(t ORDER BY t), list(n ORDER BY t)) AS inner_map, sum(n) AS n FROM c GROUP BY 1, 2)
SELECT registry_id, CAST(to_json(map(list(y ORDER BY y), list(inner_map ORDER BY y))) AS VARCHAR) AS breakdown, CAST(sum(n) AS BIGINT) AS n_records
FROM yy GROUP BY 1
