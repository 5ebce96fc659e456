-- Trend rows whose relative change over the trailing average exceeds the threshold.
WITH daily AS (
  SELECT u.usage_date,
         COALESCE(u.usage_metadata.assistant.surface, 'Unknown') AS surface,
         COALESCE(u.usage_metadata.assistant.channel, 'Unknown') AS channel,
         SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
    AND u.usage_date BETWEEN $as_of - ($days - 1) - $baseline_days AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
  GROUP BY 1, 2, 3
),
based AS (
  SELECT d.*, COALESCE((SELECT SUM(p.list_cost) FROM daily p
                        WHERE p.surface = d.surface AND p.channel = d.channel
                          AND p.usage_date >= d.usage_date - $baseline_days
                          AND p.usage_date < d.usage_date), 0) AS trailing_sum
  FROM daily d
),
v AS (
  SELECT *, CAST(list_cost * $baseline_days - trailing_sum AS DOUBLE) / NULLIF(CAST(trailing_sum AS DOUBLE), 0) AS variance
  FROM based WHERE usage_date >= $as_of - ($days - 1)
)
SELECT usage_date, surface, channel, ROUND(list_cost, 6) AS list_cost,
       ROUND(trailing_sum / $baseline_days, 6) AS prior_7d_avg_cost, ROUND(variance, 6) AS variance_vs_prior_7d
FROM v
WHERE variance IS NOT NULL AND variance > $threshold AND list_cost >= $min_cost
