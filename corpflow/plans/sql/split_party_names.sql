-- One cleaned party name per row of each adverse record, numbered in text order.
WITH t AS (
    SELECT record_id, list_filter(list_transform(string_split_regex(party_names, '[、;；，,]'),
                                                 lambda p: translate(trimws(p), '（）［］｛｝', '()[]{}')),
                                  lambda p: p NOT IN ('', ' ', 'null', 'NULL', 'None', 'N/A', '--')) AS l
    FROM adverse_records)
SELECT record_id, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position, unnest(l) AS party_name FROM t
