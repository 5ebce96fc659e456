-- Daily cost per surface and channel against the average of the previous $days dates (absent dates as 0).
WITH daily AS (
  SELECT u.usage_date AS d,
         COALESCE(u.usage_metadata.assistant.surface, 'Unknown') AS surface,
         COALESCE(u.usage_metadata.assistant.channel, 'Unknown') AS channel,
         SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS cost
  FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2, 3
),
base AS (
  SELECT d.*, COALESCE((SELECT SUM(p.cost) FROM daily p
                         WHERE p.surface = d.surface AND p.channel = d.channel
                           AND p.d >= d.d - $days AND p.d < d.d), 0) AS trailing_sum
  FROM daily d
)
SELECT d AS usage_date, surface, channel, cost AS list_cost,
       CAST(trailing_sum AS DOUBLE) / $days AS trailing_avg,
       (CAST(cost AS DOUBLE) - CAST(trailing_sum AS DOUBLE) / $days) / NULLIF(CAST(trailing_sum AS DOUBLE) / $days, 0)
         AS baseline_variance
FROM base
