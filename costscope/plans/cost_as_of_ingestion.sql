-- Daily workspace cost from rows ingested by the cutoff.
SELECT u.usage_date, u.workspace_id, CAST(COUNT(*) AS BIGINT) AS billing_records,
       SUM(u.usage_quantity) AS usage_quantity, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
  FROM billing_usage u
  LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product AND u.ingestion_date <= $cutoff
GROUP BY 1, 2
