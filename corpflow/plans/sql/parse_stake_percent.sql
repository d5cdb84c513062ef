-- Stake of every relation edge as a fraction.
WITH t AS (SELECT *, replace(trimws(stake_ratio), ',', '') AS s FROM party_relations)
SELECT corp_code, source_key, destination_key, position,
       CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0.0
            WHEN regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?%') THEN TRY_CAST(rtrim(s, '%') AS DOUBLE) / 100.0
            WHEN regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS stake
FROM t
