-- Each record once, in the first statement that is not before its month and closes on or after its ingestion date.
WITH records AS (
  SELECT record_id, account_id, cloud, sku_name, usage_unit, usage_start_time, usage_date, usage_quantity, ingestion_date
  FROM billing_usage WHERE billing_origin_product = $product
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_date) = 1
),
prices AS (SELECT DISTINCT * FROM list_prices),
placed AS (
  SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, (
    SELECT min(m) FROM (SELECT CAST(date_trunc('month', usage_date) + to_months(CAST(i AS INTEGER)) AS DATE) AS m FROM range(24) r(i))
    WHERE m + INTERVAL 1 MONTH + to_days($close_day - 1) >= ingestion_date
  ) AS statement_month
  FROM records
)
SELECT u.statement_month, u.account_id, u.usage_month, lp.currency_code, u.usage_month < u.statement_month AS is_adjustment,
       count(*) AS billing_records, CAST(sum(u.usage_quantity) AS DECIMAL(38,6)) AS usage_quantity,
       sum(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS list_cost
FROM placed u
LEFT JOIN prices lp
  ON lp.account_id = u.account_id AND lp.cloud = u.cloud
 AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
 AND lp.price_start_time <= u.usage_start_time
 AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
GROUP BY 1, 2, 3, 4, 5
