-- Daily billed users split by whether the day is their first.
WITH ud AS (
  SELECT DISTINCT identity_metadata.run_as AS u, usage_date
  FROM billing_usage WHERE billing_origin_product = $product AND identity_metadata.run_as IS NOT NULL
),
f AS (SELECT u, MIN(usage_date) AS first_day FROM ud GROUP BY u)
SELECT ud.usage_date, CAST(COUNT(*) AS BIGINT) AS active_users,
       CAST(COUNT(*) FILTER (WHERE ud.usage_date = f.first_day) AS BIGINT) AS new_users,
       CAST(COUNT(*) FILTER (WHERE ud.usage_date <> f.first_day) AS BIGINT) AS returning_users
FROM ud JOIN f USING (u)
GROUP BY ud.usage_date
