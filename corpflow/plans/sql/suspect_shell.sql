-- Shell-company signals: representative is the contact, no hiring, no registry change over three snapshots.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
snap AS (SELECT corp_code, registry_id,
                regexp_replace(frname, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS rep,
                regexp_replace(contact_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS contact
         FROM corp_registry WHERE dt = '20240331'),
same AS (SELECT corp_code, max(CASE WHEN rep IS NOT NULL AND contact IS NOT NULL
                                         AND rep NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--')
                                         AND contact NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--') AND rep = contact THEN 1 ELSE 0 END) AS v
         FROM snap GROUP BY 1),
hires AS (SELECT DISTINCT snap.corp_code FROM snap JOIN job_posts j ON j.registry_id = snap.registry_id),
versions AS (SELECT corp_code, count(DISTINCT (frname, county_code, reg_capital)) AS n FROM corp_registry
             WHERE dt IN ('20240131', '20240229', '20240331') GROUP BY 1),
parts AS (SELECT s.corp_code, same.v AS same_person, CASE WHEN hires.corp_code IS NULL THEN 1 ELSE 0 END AS no_hiring,
                 CASE WHEN versions.n = 1 THEN 1 ELSE 0 END AS no_change
          FROM spine s LEFT JOIN same USING (corp_code) LEFT JOIN hires USING (corp_code) LEFT JOIN versions USING (corp_code))
SELECT corp_code, same_person, no_hiring, no_change,
       CASE WHEN same_person = 1 AND no_hiring = 1 AND no_change = 1 THEN 1 ELSE 0 END AS suspect_shell
FROM parts
