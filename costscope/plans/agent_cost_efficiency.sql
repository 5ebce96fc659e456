-- Weekly cost per record and per billed user of each agent, against all agents of its workspace that week.
WITH per AS (
  SELECT CAST(date_trunc('week', u.usage_date) AS DATE) AS week_start, u.workspace_id,
         u.usage_metadata.assistant.agent_id AS agent_id,
         COUNT(*) AS billing_records,
         COUNT(DISTINCT u.identity_metadata.run_as) AS billed_users,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product AND u.usage_metadata.assistant.agent_id IS NOT NULL
  GROUP BY 1, 2, 3
),
rated AS (
  SELECT *,
         CAST(list_cost AS DOUBLE) / NULLIF(CAST(billing_records AS DOUBLE), 0) AS cost_per_record,
         CAST(SUM(list_cost) OVER (PARTITION BY week_start, workspace_id) AS DOUBLE)
           / NULLIF(CAST(SUM(billing_records) OVER (PARTITION BY week_start, workspace_id) AS DOUBLE), 0)
           AS workspace_cost_per_record
  FROM per
)
SELECT week_start, workspace_id, agent_id, CAST(billing_records AS BIGINT) AS billing_records,
       CAST(billed_users AS BIGINT) AS billed_users, list_cost, cost_per_record,
       CAST(list_cost AS DOUBLE) / NULLIF(CAST(billed_users AS DOUBLE), 0) AS cost_per_user,
       workspace_cost_per_record,
       cost_per_record / NULLIF(workspace_cost_per_record, 0) AS relative_cost_per_record
FROM rated
