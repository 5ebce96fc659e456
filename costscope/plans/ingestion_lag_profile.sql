-- Ingestion delay distribution per usage date.
WITH g AS (
  SELECT usage_date, CAST(date_diff('day', usage_date, ingestion_date) AS INTEGER) AS lag_days, COUNT(*) AS records
  FROM billing_usage GROUP BY 1, 2
)
SELECT usage_date, lag_days, CAST(records AS BIGINT) AS records,
       SUM(records) OVER (PARTITION BY usage_date ORDER BY lag_days) / SUM(records) OVER (PARTITION BY usage_date) AS cumulative_share
FROM g
