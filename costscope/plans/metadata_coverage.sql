-- Coverage counts with FILTER clauses over the left-priced window.
WITH priced AS (
  SELECT u.usage_date, u.workspace_id,
         COALESCE(u.usage_metadata.assistant.surface, 'Unknown') AS surface,
         COALESCE(u.usage_metadata.assistant.channel, 'Unknown') AS channel,
         u.identity_metadata.run_as AS run_as,
         u.usage_metadata.assistant.agent_id AS agent_id,
         lp.account_id IS NOT NULL AS matched,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
),
g AS (
  SELECT usage_date, workspace_id, surface, channel,
         COUNT(*) AS billing_records,
         COUNT(*) FILTER (WHERE run_as IS NOT NULL) AS records_with_user,
         COUNT(*) FILTER (WHERE run_as IS NULL) AS records_without_user,
         COUNT(*) FILTER (WHERE agent_id IS NOT NULL) AS records_with_agent_id,
         COUNT(*) FILTER (WHERE matched) AS records_with_price,
         COUNT(DISTINCT run_as) AS distinct_users,
         COUNT(DISTINCT agent_id) AS distinct_agent_ids,
         SUM(cost) AS list_cost,
         SUM(CASE WHEN run_as IS NULL THEN cost ELSE 0 END) AS unattributed_list_cost
  FROM priced GROUP BY usage_date, workspace_id, surface, channel
)
SELECT usage_date, workspace_id, surface, channel,
       CAST(billing_records AS BIGINT) AS billing_records,
       CAST(records_with_user AS BIGINT) AS records_with_user,
       CAST(records_without_user AS BIGINT) AS records_without_user,
       CAST(records_with_agent_id AS BIGINT) AS records_with_agent_id,
       CAST(records_with_price AS BIGINT) AS records_with_price,
       CAST(distinct_users AS BIGINT) AS distinct_users,
       CAST(distinct_agent_ids AS BIGINT) AS distinct_agent_ids,
       ROUND(records_with_user / billing_records, 6) AS user_coverage_ratio,
       ROUND(records_with_agent_id / billing_records, 6) AS agent_id_coverage_ratio,
       ROUND(records_with_price / billing_records, 6) AS price_coverage_ratio,
       ROUND(list_cost, 6) AS list_cost,
       ROUND(unattributed_list_cost, 6) AS unattributed_list_cost
FROM g
