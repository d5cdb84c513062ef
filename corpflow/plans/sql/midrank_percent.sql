-- Mean-rank percent of latest revenue (NULL as 0) within the industry, over the largest mean rank.
WITH f AS (SELECT registry_id, industry_code, coalesce(revenue, 0.0) AS x FROM features()),
r AS (SELECT *, rank() OVER (PARTITION BY industry_code ORDER BY x) + (count(*) OVER (PARTITION BY industry_code, x) - 1) / 2.0 AS mid FROM f)
SELECT registry_id, industry_code, mid / max(mid) OVER (PARTITION BY industry_code) AS pct FROM r
