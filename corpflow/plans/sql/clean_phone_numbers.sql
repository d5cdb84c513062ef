-- Distinct valid phones per company over all snapshots, with a mobile flag.
WITH d AS (
    SELECT corp_code, regexp_replace(regexp_replace(regexp_replace(trimws(contact_phone), '^\+86', ''), '(转|ext).*$', ''),
                                     '[^0-9]', '', 'g') AS phone
    FROM corp_registry),
v AS (SELECT DISTINCT corp_code, phone FROM d
      WHERE length(phone) > 0
        AND CASE WHEN phone LIKE '0%' THEN length(phone) BETWEEN 11 AND 15 ELSE length(phone) BETWEEN 7 AND 15 END
        AND NOT regexp_full_match(phone, '0+|1+|2+|3+|4+|5+|6+|7+|8+|9+')
        AND NOT contains(phone, '12345678') AND NOT contains(phone, '87654321'))
SELECT corp_code, phone, CASE WHEN regexp_full_match(phone, '1[3-9][0-9]{9}') THEN 1 ELSE 0 END AS is_mobile FROM v
