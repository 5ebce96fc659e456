-- Every price row, flattened.
SELECT account_id, cloud, sku_name, usage_unit, currency_code,
       timezone('UTC', price_start_time) AS price_start_time, timezone('UTC', price_end_time) AS price_end_time,
       pricing.effective_list."default" AS unit_price, pricing."default" AS default_price
FROM list_prices
