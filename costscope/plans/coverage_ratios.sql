-- User, agent and price coverage per usage date, over the joined rows.
WITH g AS (
  SELECT u.usage_date,
         COUNT(*) AS n,
         COUNT(*) FILTER (WHERE u.identity_metadata.run_as IS NOT NULL) AS with_user,
         COUNT(*) FILTER (WHERE u.identity_metadata.run_as IS NULL) AS without_user,
         COUNT(*) FILTER (WHERE u.usage_metadata.assistant.agent_id IS NOT NULL) AS with_agent,
         COUNT(*) FILTER (WHERE lp.account_id IS NOT NULL) AS with_price
  FROM billing_usage u
LEFT JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
WHERE u.billing_origin_product = $product
  GROUP BY 1
)
SELECT usage_date, CAST(n AS BIGINT) AS billing_records, CAST(with_user AS BIGINT) AS records_with_user,
       CAST(without_user AS BIGINT) AS records_without_user, CAST(with_agent AS BIGINT) AS records_with_agent,
       CAST(with_price AS BIGINT) AS records_with_price,
       CAST(with_user AS DOUBLE) / NULLIF(n, 0) AS user_coverage,
       CAST(with_agent AS DOUBLE) / NULLIF(n, 0) AS agent_coverage,
       CAST(with_price AS DOUBLE) / NULLIF(n, 0) AS price_coverage
FROM g
