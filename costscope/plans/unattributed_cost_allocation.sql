-- User-less priced cost per hour and workspace, split by the users' interaction counts.
WITH pools AS (
  SELECT date_trunc('hour', timezone('UTC', u.usage_start_time)) AS h, u.workspace_id AS ws, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS pool
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id) AND u.identity_metadata.run_as IS NULL
  GROUP BY 1, 2
),
ev AS (
  SELECT date_trunc('hour', timezone('UTC', event_time)) AS h, workspace_id AS ws, initiated_by AS usr, COUNT(*) AS n
  FROM assistant_events WHERE event_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR workspace_id = $workspace_id) AND initiated_by IS NOT NULL
  GROUP BY 1, 2, 3
),
tot AS (SELECT h, ws, SUM(n) AS total FROM ev GROUP BY 1, 2)
SELECT p.h AS hour_utc, p.ws AS workspace_id, COALESCE(e.usr, 'Unattributed') AS user_name,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS user_events,
       CASE WHEN e.usr IS NULL THEN CAST(p.pool AS DOUBLE) ELSE CAST(p.pool AS DOUBLE) * e.n / t.total END AS allocated_cost
FROM pools p
LEFT JOIN ev e ON e.h = p.h AND e.ws = p.ws
LEFT JOIN tot t ON t.h = p.h AND t.ws = p.ws
