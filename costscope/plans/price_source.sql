-- The price history with the effective list unit price of each row.
SELECT account_id, cloud, sku_name, usage_unit, currency_code, price_start_time, price_end_time,
       pricing.effective_list."default" AS unit_price, pricing."default" AS default_price
FROM list_prices
