-- Company age in whole years at 2024-03-31, from the latest-updated row of the run snapshot.
WITH rows AS (SELECT corp_code, found_date,
                     row_number() OVER (PARTITION BY corp_code ORDER BY updated_at DESC NULLS LAST, found_date ASC NULLS LAST) AS rn
              FROM corp_registry WHERE dt = '20240331')
SELECT corp_code, CAST(floor(date_diff('day', found_date, DATE '2024-03-31') / 365.0) AS INTEGER) AS basic_esage
FROM rows WHERE rn = 1
