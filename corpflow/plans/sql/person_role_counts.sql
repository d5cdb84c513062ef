-- Distinct companies per person in each role.
WITH r AS (SELECT DISTINCT source_key AS person_key, position, destination_key FROM party_relations
           WHERE source_isperson = 1 AND position IN ('股东', '法定代表人', '高管', '董事', '监事', '实际控制人'))
SELECT person_key,
       count(*) FILTER (WHERE position = '股东') AS n_shareholder, count(*) FILTER (WHERE position = '法定代表人') AS n_legal_rep,
       count(*) FILTER (WHERE position = '高管') AS n_manager, count(*) FILTER (WHERE position = '董事') AS n_director,
       count(*) FILTER (WHERE position = '监事') AS n_supervisor, count(*) FILTER (WHERE position = '实际控制人') AS n_controller
FROM r GROUP BY 1
