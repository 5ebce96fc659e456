-- The joined rows are numbered at each step; a step keeps the rows numbered 1.
WITH usage_rows AS (
  SELECT *, row_number() OVER (PARTITION BY record_id) AS delivery FROM billing_usage WHERE billing_origin_product = $product
),
price_rows AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, cloud, sku_name, usage_unit, currency_code, price_start_time, price_end_time, pricing) AS copy
    FROM list_prices
),
joined AS (
  SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS m, u.account_id AS a, u.record_id, delivery, copy,
         lp.currency_code = $currency AS wanted, lp.price_start_time AS s, lp.pricing.effective_list."default" AS p,
         COALESCE(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default", 0) AS cost
    FROM usage_rows u
  JOIN price_rows lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, delivery = 1 AND copy = 1 AND COALESCE(wanted, FALSE) ORDER BY s DESC, p ASC NULLS LAST) AS choice
    FROM joined
),
sums AS (
  SELECT m, a, SUM(cost) AS c0, COALESCE(SUM(cost) FILTER (delivery = 1), 0) AS c1,
         COALESCE(SUM(cost) FILTER (delivery = 1 AND copy = 1), 0) AS c2,
         COALESCE(SUM(cost) FILTER (delivery = 1 AND copy = 1 AND wanted), 0) AS c3,
         COALESCE(SUM(cost) FILTER (delivery = 1 AND copy = 1 AND wanted AND choice = 1), 0) AS c4
    FROM kept GROUP BY ALL
)
SELECT m AS usage_month, a AS account_id, c0 AS reported_cost, c0 - c1 AS repeated_records_cost, c1 - c2 AS repeated_prices_cost,
       c2 - c3 AS other_currency_cost, c3 - c4 AS overlapping_prices_cost, c4 AS net_cost
  FROM sums
