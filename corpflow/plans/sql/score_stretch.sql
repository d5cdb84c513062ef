-- Revenue score stretched at its 70th and 90th percentiles onto 40-60, 60-80 and 80-99.
WITH s AS (SELECT registry_id, s_revenue AS x FROM minmax()),
p AS (SELECT quantile_cont(x, 0.7) AS p70, quantile_cont(x, 0.9) AS p90 FROM s),
t AS (SELECT s.*, CASE WHEN x <= p70 THEN 0 WHEN x < p90 THEN 1 ELSE 2 END AS seg FROM s, p),
r AS (SELECT *, min(x) OVER (PARTITION BY seg) AS lo, max(x) OVER (PARTITION BY seg) AS hi,
             CASE seg WHEN 0 THEN 40.0 WHEN 1 THEN 60.0 ELSE 80.0 END AS tlo,
             CASE seg WHEN 0 THEN 60.0 WHEN 1 THEN 80.0 ELSE 99.0 END AS thi FROM t)
SELECT registry_id, CASE WHEN hi = lo THEN tlo ELSE tlo + (x - lo) * (thi - tlo) / (hi - lo) END AS stretched FROM r
