-- Per company and holder: greatest stake, beneficiary and controller flags, and the companies the holder holds.
WITH t AS (SELECT *, replace(trimws(stake_ratio), ',', '') AS x FROM party_relations
           WHERE position IN ('股东', '投资', '实际控制人') AND destination_isperson = 0 AND source_key <> destination_key),
v AS (SELECT *, CASE WHEN x = '' THEN 0.0 WHEN regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?%') THEN TRY_CAST(rtrim(x, '%') AS DOUBLE) / 100.0
                     WHEN regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END AS stake FROM t),
p AS (SELECT destination_key AS company_key, source_key AS holder_key, max(stake) AS stake,
             max(source_isperson) = 1 OR source_key NOT IN (SELECT destination_key FROM t) AS ultimate,
             bool_or(position = '实际控制人') AS controls
      FROM v GROUP BY 1, 2)
SELECT company_key, holder_key, stake, CASE WHEN ultimate AND stake > 0.25 THEN 1 ELSE 0 END AS final_beneficiary,
       CASE WHEN ultimate AND controls THEN 1 ELSE 0 END AS actual_beneficiary,
       CASE WHEN stake >= 0.05 THEN 1 ELSE 0 END AS controller, count(*) OVER (PARTITION BY holder_key) AS n_holdings
FROM p
