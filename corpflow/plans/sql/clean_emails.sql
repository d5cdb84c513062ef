-- Distinct plausible emails per company over all snapshots.
SELECT DISTINCT corp_code, clean(email) AS email FROM corp_registry
WHERE clean(email) IS NOT NULL AND length(clean(email)) > 8 AND NOT regexp_full_match(clean(email), '[0-9]+')
  AND NOT regexp_matches(clean(email), '[\x{4e00}-\x{9fff}\x{3400}-\x{4dbf}]') AND NOT starts_with(clean(email), '0000@')
