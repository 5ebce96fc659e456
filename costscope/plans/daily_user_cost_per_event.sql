-- Daily cost and interactions per workspace and user, full outer joined.
WITH cost AS (
  SELECT u.usage_date AS d, u.workspace_id AS ws, u.identity_metadata.run_as AS usr,
         COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2, 3
),
act AS (SELECT event_date AS d, workspace_id AS ws, initiated_by AS usr, COUNT(*) AS n FROM assistant_events GROUP BY 1, 2, 3)
SELECT COALESCE(c.d, a.d) AS activity_date, COALESCE(c.ws, a.ws) AS workspace_id, COALESCE(c.usr, a.usr) AS user_name,
       COALESCE(c.list_cost, 0) AS list_cost, CAST(COALESCE(a.n, 0) AS BIGINT) AS assistant_events,
       CAST(COALESCE(c.list_cost, 0) AS DOUBLE) / NULLIF(COALESCE(a.n, 0), 0) AS cost_per_event
FROM cost c FULL OUTER JOIN act a ON c.d = a.d AND c.ws = a.ws AND c.usr = a.usr
