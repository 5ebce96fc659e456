-- Cost per record of each agent and week beside that of the week before.
WITH weekly AS (
  SELECT u.usage_metadata.assistant.agent_id AS agent_id, CAST(date_trunc('week', u.usage_date) AS DATE) AS w,
         COUNT(*) AS n, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
   WHERE u.billing_origin_product = $product AND u.usage_metadata.assistant.agent_id IS NOT NULL
   GROUP BY 1, 2
),
rated AS (SELECT *, CAST(cost AS DOUBLE) / n AS rate FROM weekly)
SELECT a.agent_id, a.w AS week_start, a.n AS billing_records, a.cost AS list_cost, a.rate AS cost_per_record,
       b.rate AS prior_cost_per_record, (a.rate - b.rate) / NULLIF(b.rate, 0) AS change,
       COALESCE(a.rate - b.rate > $threshold * abs(b.rate), FALSE) AS rose
  FROM rated a LEFT JOIN rated b ON b.agent_id = a.agent_id AND b.w = a.w - 7
