-- Price rows in force at one instant.
SELECT account_id, cloud, sku_name, usage_unit, currency_code,
       timezone('UTC', price_start_time) AS price_start_time, timezone('UTC', price_end_time) AS price_end_time,
       pricing.effective_list."default" AS unit_price
FROM list_prices
WHERE price_start_time <= $at AND (price_end_time IS NULL OR $at < price_end_time)
