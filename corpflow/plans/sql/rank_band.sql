-- Top-percent band of the descending revenue rank within the province.
WITH f AS (SELECT * FROM features() WHERE revenue IS NOT NULL),
r AS (SELECT registry_id, province_code,
             100.0 * rank() OVER (PARTITION BY province_code ORDER BY revenue DESC) / count(*) OVER (PARTITION BY province_code) AS p FROM f)
SELECT registry_id, province_code,
       CAST(CASE WHEN p < 5 THEN 5 WHEN p < 10 THEN 10 WHEN p < 20 THEN 20 WHEN p < 30 THEN 30 WHEN p < 40 THEN 40
            WHEN p < 50 THEN 50 WHEN p < 60 THEN 60 WHEN p < 70 THEN 70 WHEN p < 80 THEN 80 WHEN p < 90 THEN 90
            ELSE 100 END AS INTEGER) AS band
FROM r
