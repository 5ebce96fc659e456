-- Product usage without a matching price row, per price key.
WITH unpriced AS (
  SELECT u.* FROM billing_usage u
  WHERE u.billing_origin_product = $product
    AND NOT EXISTS (SELECT 1 FROM list_prices lp
                    WHERE lp.account_id = u.account_id AND lp.cloud = u.cloud
                      AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
                      AND lp.price_start_time <= u.usage_start_time
                      AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time))
)
SELECT x.account_id, x.cloud, x.sku_name, x.usage_unit,
       CAST(COUNT(*) AS BIGINT) AS unpriced_records, SUM(x.usage_quantity) AS unpriced_quantity,
       timezone('UTC', MIN(x.usage_start_time)) AS first_start, timezone('UTC', MAX(x.usage_start_time)) AS last_start,
       EXISTS (SELECT 1 FROM list_prices lp WHERE lp.account_id = x.account_id AND lp.cloud = x.cloud
               AND lp.sku_name = x.sku_name AND lp.usage_unit = x.usage_unit) AS key_has_prices
FROM unpriced x
GROUP BY 1, 2, 3, 4
