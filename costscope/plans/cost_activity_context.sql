-- One surface's priced cost per hour, workspace and user, full-outer-joined to activity.
WITH cost AS (
  SELECT date_trunc('hour', timezone('UTC', u.usage_start_time)) AS h,
         u.workspace_id AS ws, u.identity_metadata.run_as AS usr,
         COUNT(*) AS billing_records,
         SUM(u.usage_quantity) AS usage_quantity,
         SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_metadata.assistant.surface = $code_surface
    AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
  GROUP BY 1, 2, 3
),
act AS (
  SELECT date_trunc('hour', timezone('UTC', event_time)) AS h,
         workspace_id AS ws, initiated_by AS usr, COUNT(*) AS n
  FROM assistant_events
  WHERE event_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR workspace_id = $workspace_id)
  GROUP BY 1, 2, 3
)
SELECT COALESCE(c.h, a.h) AS activity_hour_utc,
       COALESCE(c.ws, a.ws) AS workspace_id,
       COALESCE(c.usr, a.usr) AS user_name,
       CAST(COALESCE(c.billing_records, 0) AS BIGINT) AS billing_records,
       ROUND(COALESCE(c.usage_quantity, 0), 6) AS usage_quantity,
       ROUND(COALESCE(c.list_cost, 0), 6) AS list_cost,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS assistant_events,
       'Heuristic user/workspace/hour context only - not session attribution' AS attribution_limit
FROM cost c
FULL OUTER JOIN act a ON c.h = a.h AND c.ws = a.ws AND c.usr = a.usr
