-- Hourly cost and hourly interactions per workspace and user, full outer; NULL users never match.
WITH cost AS (
  SELECT date_trunc('hour', timezone('UTC', u.usage_start_time)) AS h, u.workspace_id AS ws,
         u.identity_metadata.run_as AS usr, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2, 3
),
ev AS (
  SELECT date_trunc('hour', timezone('UTC', event_time)) AS h, workspace_id AS ws, initiated_by AS usr,
         COUNT(*) AS n
  FROM assistant_events
  GROUP BY 1, 2, 3
)
SELECT COALESCE(c.h, e.h) AS hour_utc, COALESCE(c.ws, e.ws) AS workspace_id, COALESCE(c.usr, e.usr) AS user_name,
       COALESCE(c.list_cost, 0) AS list_cost, CAST(COALESCE(e.n, 0) AS BIGINT) AS assistant_events
FROM cost c FULL OUTER JOIN ev e ON c.h = e.h AND c.ws = e.ws AND c.usr = e.usr
