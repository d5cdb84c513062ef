-- 1 when a company's mobile number (any snapshot) is carried by at least two companies.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
cleaned AS (SELECT DISTINCT corp_code,
                   regexp_replace(regexp_replace(regexp_replace(
                       regexp_replace(contact_phone, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g'),
                       '^\+86', ''), '(转|ext).*$', ''), '[^0-9]', '', 'g') AS phone
            FROM corp_registry),
mobiles AS (SELECT * FROM cleaned WHERE regexp_full_match(phone, '1[3-9][0-9]{9}')),
shared AS (SELECT phone FROM mobiles GROUP BY phone HAVING count(DISTINCT corp_code) >= 2)
SELECT s.corp_code,
       CASE WHEN EXISTS (SELECT 1 FROM mobiles m JOIN shared USING (phone) WHERE m.corp_code = s.corp_code) THEN 1 ELSE 0 END AS basic_multi_phone
FROM spine s
