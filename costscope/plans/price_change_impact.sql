-- Usage in the week around each price change and the cost effect of the new price.
WITH changes AS (
  SELECT DISTINCT n.account_id, n.cloud, n.sku_name, n.usage_unit, n.currency_code, n.price_start_time AS changed_at,
         o.pricing.effective_list."default" AS old_price, n.pricing.effective_list."default" AS new_price
  FROM list_prices o JOIN list_prices n
    ON o.account_id = n.account_id AND o.cloud = n.cloud AND o.sku_name = n.sku_name
   AND o.usage_unit = n.usage_unit AND o.currency_code = n.currency_code AND o.price_end_time = n.price_start_time
)
SELECT c.account_id, c.cloud, c.sku_name, c.usage_unit, c.currency_code, timezone('UTC', c.changed_at) AS changed_at,
       c.old_price, c.new_price,
       COALESCE(SUM(u.usage_quantity) FILTER (WHERE u.usage_start_time < c.changed_at), 0) AS before_quantity,
       COALESCE(SUM(u.usage_quantity) FILTER (WHERE u.usage_start_time >= c.changed_at), 0) AS after_quantity,
       COALESCE(SUM(u.usage_quantity) FILTER (WHERE u.usage_start_time >= c.changed_at), 0)
         * CAST(c.new_price - c.old_price AS DECIMAL(38,6)) AS after_cost_delta
FROM changes c
LEFT JOIN billing_usage u
  ON u.billing_origin_product = $product AND u.account_id = c.account_id AND u.cloud = c.cloud
 AND u.sku_name = c.sku_name AND u.usage_unit = c.usage_unit
 AND u.usage_start_time >= c.changed_at - INTERVAL 7 DAY AND u.usage_start_time < c.changed_at + INTERVAL 7 DAY
GROUP BY c.account_id, c.cloud, c.sku_name, c.usage_unit, c.currency_code, c.changed_at, c.old_price, c.new_price
