-- A first run processes every ingestion date: input rows and priced rows of the product per date.
WITH priced AS (
  SELECT u.ingestion_date, u.rid
  FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM billing_usage WHERE billing_origin_product = $product) u
    LEFT JOIN list_prices lp
      ON lp.account_id = u.account_id AND lp.cloud = u.cloud
     AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
     AND lp.price_start_time <= u.usage_start_time
     AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
)
SELECT d.ingestion_date, CAST(COUNT(DISTINCT p.rid) AS BIGINT) AS input_records, CAST(COUNT(p.rid) AS BIGINT) AS priced_rows
FROM (SELECT DISTINCT ingestion_date FROM billing_usage) d LEFT JOIN priced p ON p.ingestion_date = d.ingestion_date
GROUP BY 1
