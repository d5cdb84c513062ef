-- Related-party pairs of run-snapshot companies (by registry id): self; holder and investee over ownership edges of
-- at least 5 %; two-step chains over edges of at least 20 % each (stake multiplied); common targets held 30 % or more
-- by both (smaller stake). One row per (seed, party, relation) with the largest stake and smallest name.
CREATE OR REPLACE TEMP MACRO stake(x) AS CASE
    WHEN replace(trimws(x), ',', '') IS NULL THEN NULL WHEN replace(trimws(x), ',', '') = '' THEN 0.0
    WHEN regexp_full_match(replace(trimws(x), ',', ''), '-?[0-9]+(\.[0-9]+)?%') THEN TRY_CAST(rtrim(replace(trimws(x), ',', ''), '%') AS DOUBLE) / 100.0
    WHEN regexp_full_match(replace(trimws(x), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(trimws(x), ',', '') AS DOUBLE) END;
CREATE OR REPLACE TEMP MACRO holdings(lo) AS TABLE
    SELECT source_key AS holder, destination_key AS target, max(stake(stake_ratio)) AS stake,
           min(trimws(source_name)) AS holder_name, min(trimws(destination_name)) AS target_name
    FROM party_relations WHERE position IN ('股东', '投资') AND stake(stake_ratio) >= lo GROUP BY 1, 2;
WITH seeds AS (SELECT registry_id AS seed, min(trimws(company_name)) AS seed_name FROM corp_registry
               WHERE dt = '20240331' AND registry_id IS NOT NULL GROUP BY 1),
d AS (SELECT * FROM holdings(0.05)), c AS (SELECT * FROM holdings(0.2)), t AS (SELECT * FROM holdings(0.3)),
u AS (SELECT seed, seed AS party_key, seed_name AS party_name, 'self' AS relation, 1.0 AS stake FROM seeds
      UNION ALL SELECT s.seed, d.holder, d.holder_name, 'holder', d.stake FROM d JOIN seeds s ON d.target = s.seed
      UNION ALL SELECT s.seed, d.target, d.target_name, 'investee', d.stake FROM d JOIN seeds s ON d.holder = s.seed
      UNION ALL SELECT a.holder, b.target, b.target_name, 'chain_investee', a.stake * b.stake FROM c a JOIN c b ON a.target = b.holder
                WHERE a.holder IN (SELECT seed FROM seeds)
      UNION ALL SELECT a.target, b.holder, b.holder_name, 'chain_holder', a.stake * b.stake FROM c a JOIN c b ON a.holder = b.target
                WHERE a.target IN (SELECT seed FROM seeds)
      UNION ALL SELECT x.holder, y.holder, y.holder_name, 'common_target', least(x.stake, y.stake) FROM t x JOIN t y
                ON x.target = y.target AND x.holder <> y.holder WHERE x.holder IN (SELECT seed FROM seeds))
SELECT seed, party_key, min(party_name) AS party_name, relation, max(stake) AS stake
FROM u WHERE relation = 'self' OR seed <> party_key GROUP BY seed, party_key, relation
