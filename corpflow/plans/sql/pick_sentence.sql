-- The sentence of each news item named by its n_k locator.
WITH t AS (SELECT news_id, regexp_extract_all(content, '[^。]*。|[^。]+$') AS parts,
                  TRY_CAST(regexp_extract(sentence_locator, '^n_([0-9]+)$', 1) AS INTEGER) AS k
           FROM news_items)
SELECT news_id, CASE WHEN k >= 1 AND k <= len(parts) THEN parts[k] END AS sentence FROM t
