-- Daily series with baselines from correlated look-ups over the warm-up-extended window.
WITH priced AS (
  SELECT u.usage_date, u.workspace_id,
         u.identity_metadata.run_as AS run_as,
         COALESCE(u.usage_metadata.assistant.surface, 'Unknown') AS surface,
         COALESCE(u.usage_metadata.assistant.channel, 'Unknown') AS channel,
         u.usage_quantity,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_date BETWEEN $as_of - ($days - 1) - $baseline_days AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
),
daily AS (
  SELECT usage_date, surface, channel,
         COUNT(*) AS billing_records,
         COUNT(DISTINCT workspace_id) AS distinct_workspaces,
         COUNT(DISTINCT run_as) AS distinct_users,
         SUM(usage_quantity) AS usage_quantity,
         SUM(cost) AS list_cost
  FROM priced GROUP BY usage_date, surface, channel
),
based AS (
  SELECT d.*,
         (SELECT p.list_cost FROM daily p
           WHERE p.surface = d.surface AND p.channel = d.channel
             AND p.usage_date = d.usage_date - 1) AS prior_day_cost,
         COALESCE((SELECT SUM(p.list_cost) FROM daily p
           WHERE p.surface = d.surface AND p.channel = d.channel
             AND p.usage_date >= d.usage_date - $baseline_days
             AND p.usage_date < d.usage_date), 0) AS trailing_sum
  FROM daily d
)
SELECT usage_date, surface, channel,
       CAST(billing_records AS BIGINT) AS billing_records,
       CAST(distinct_workspaces AS BIGINT) AS distinct_workspaces,
       CAST(distinct_users AS BIGINT) AS distinct_users,
       ROUND(usage_quantity, 6) AS usage_quantity,
       ROUND(list_cost, 6) AS list_cost,
       ROUND(prior_day_cost, 6) AS prior_day_cost,
       ROUND(trailing_sum / $baseline_days, 6) AS prior_7d_avg_cost,
       ROUND(CAST(list_cost * $baseline_days - trailing_sum AS DOUBLE)
             / NULLIF(CAST(trailing_sum AS DOUBLE), 0), 6) AS variance_vs_prior_7d
FROM based
WHERE usage_date >= $as_of - ($days - 1)
