-- Rows of the newest snapshot with at least 100 rows whose month is at most 2024-03 (fall forward otherwise).
WITH snaps AS (SELECT dt FROM corp_registry GROUP BY dt HAVING count(*) >= 100),
pick AS (SELECT coalesce((SELECT max(dt) FROM snaps WHERE substr(dt, 1, 6) <= '202403'),
                         (SELECT min(dt) FROM snaps WHERE substr(dt, 1, 6) > '202403')) AS dt)
SELECT corp_code, dt, registry_id, company_name, status, contact_phone, updated_at
FROM corp_registry WHERE dt = (SELECT dt FROM pick)
