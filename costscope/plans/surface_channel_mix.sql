-- Monthly cost share per labelled surface and channel.
WITH per AS (
  SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS usage_month,
         COALESCE(u.usage_metadata.assistant.surface, 'Unknown') AS surface,
         COALESCE(u.usage_metadata.assistant.channel, 'Unknown') AS channel,
         COUNT(*) AS billing_records, COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS list_cost
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2, 3
)
SELECT usage_month, surface, channel, CAST(billing_records AS BIGINT) AS billing_records, list_cost,
       CAST(list_cost AS DOUBLE) / NULLIF(CAST(SUM(list_cost) OVER (PARTITION BY usage_month) AS DOUBLE), 0) AS share
FROM per
