-- Headcount of distinct posts in the last three months against the three before (as of 2024-03-31).
WITH p AS (SELECT DISTINCT * FROM job_posts WHERE registry_id IS NOT NULL),
h AS (SELECT registry_id, pub_date, headcount(headcount_text) AS heads FROM p),
s AS (SELECT registry_id,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2023-12-31' AND pub_date <= DATE '2024-03-31'), 0) AS recent,
             coalesce(sum(heads) FILTER (WHERE pub_date > DATE '2023-09-30' AND pub_date <= DATE '2023-12-31'), 0) AS prior
      FROM h WHERE pub_date > DATE '2023-09-30' AND pub_date <= DATE '2024-03-31' GROUP BY 1)
SELECT registry_id, CAST(recent AS BIGINT) AS recent, CAST(prior AS BIGINT) AS prior,
       CASE WHEN prior > 0 THEN (recent - prior) / prior WHEN recent > 0 THEN 1.0 ELSE 0.0 END AS growth
FROM s
