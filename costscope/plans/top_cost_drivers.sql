-- Six leaderboards, each ranked on its own, joined on a spine of the ranks present.
WITH priced AS (
  SELECT u.workspace_id, u.sku_name,
         u.identity_metadata.run_as AS run_as,
         u.usage_metadata.assistant.surface AS surface,
         u.usage_metadata.assistant.channel AS channel,
         u.usage_metadata.assistant.agent_id AS agent_id,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default" AS cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
),
dims AS (
  SELECT 'user' AS board, COALESCE(run_as, 'Unattributed') AS val, cost FROM priced
  UNION ALL SELECT 'workspace', workspace_id, cost FROM priced
  UNION ALL SELECT 'agent', agent_id, cost FROM priced WHERE agent_id IS NOT NULL
  UNION ALL SELECT 'sku', sku_name, cost FROM priced
  UNION ALL SELECT 'surface', COALESCE(surface, 'Unknown'), cost FROM priced
  UNION ALL SELECT 'channel', COALESCE(channel, 'Unknown'), cost FROM priced
),
per_value AS (SELECT board, val, SUM(cost) AS cost FROM dims GROUP BY board, val),
totals AS (SELECT board, SUM(cost) AS total FROM per_value GROUP BY board),
ranked AS (
  SELECT p.board, p.val, p.cost,
         CAST(p.cost AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS share,
         ROW_NUMBER() OVER (PARTITION BY p.board ORDER BY p.cost DESC NULLS LAST, p.val ASC NULLS FIRST) AS r
  FROM per_value p JOIN totals t ON t.board = p.board
),
spine AS (SELECT DISTINCT r FROM ranked WHERE r <= $n)
SELECT CAST(s.r AS INTEGER) AS driver_rank,
       us.val AS top_user, ROUND(us.cost, 6) AS top_user_cost, ROUND(us.share, 6) AS top_user_share,
       ws.val AS top_workspace, ROUND(ws.cost, 6) AS top_workspace_cost, ROUND(ws.share, 6) AS top_workspace_share,
       ag.val AS top_agent_or_space_id, ROUND(ag.cost, 6) AS top_agent_or_space_cost,
       ROUND(ag.share, 6) AS top_agent_or_space_share,
       sk.val AS top_sku, ROUND(sk.cost, 6) AS top_sku_cost,
       sf.val AS top_surface, ROUND(sf.cost, 6) AS top_surface_cost,
       ch.val AS top_channel, ROUND(ch.cost, 6) AS top_channel_cost
FROM spine s
LEFT JOIN ranked us ON us.board = 'user' AND us.r = s.r
LEFT JOIN ranked ws ON ws.board = 'workspace' AND ws.r = s.r
LEFT JOIN ranked ag ON ag.board = 'agent' AND ag.r = s.r
LEFT JOIN ranked sk ON sk.board = 'sku' AND sk.r = s.r
LEFT JOIN ranked sf ON sf.board = 'surface' AND sf.r = s.r
LEFT JOIN ranked ch ON ch.board = 'channel' AND ch.r = s.r
ORDER BY driver_rank
