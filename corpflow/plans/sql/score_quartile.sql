-- Quartile points of imputed R&D expense with top 10. The imputed values are computed once, so that a mean which is
-- itself a quartile compares as equal to it.
WITH i AS MATERIALIZED (SELECT registry_id, rd_expense AS x FROM imputed()),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM i)
SELECT registry_id, CASE WHEN x = 0 THEN 0.0 WHEN x <= q1 THEN 2.5 WHEN x <= q2 THEN 5.0
                         WHEN x <= q3 THEN 7.5 ELSE 10.0 END AS points
FROM i, q
