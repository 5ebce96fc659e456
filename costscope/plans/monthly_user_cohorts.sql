-- Retention of billed users by the month of their first usage.
WITH um AS (
  SELECT DISTINCT identity_metadata.run_as AS u, CAST(date_trunc('month', usage_date) AS DATE) AS m
  FROM billing_usage WHERE billing_origin_product = $product AND identity_metadata.run_as IS NOT NULL
),
c AS (SELECT u, MIN(m) AS cohort_month FROM um GROUP BY u),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT c.cohort_month, um.m AS activity_month, CAST(s.cohort_users AS BIGINT) AS cohort_users,
       CAST(COUNT(*) AS BIGINT) AS active_users, COUNT(*) / s.cohort_users AS retention
FROM um JOIN c USING (u) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, um.m, s.cohort_users
