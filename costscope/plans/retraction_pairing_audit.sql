-- Retractions paired by shape with the originals they negate; copies of a record id count once.
WITH rows AS (
  SELECT DISTINCT ON (record_id) record_id, record_type, usage_quantity, usage_date, account_id, workspace_id,
         cloud, sku_name, usage_unit, usage_start_time, usage_end_time
  FROM billing_usage
  WHERE billing_origin_product = $product AND record_type IN ('ORIGINAL', 'RETRACTION')
),
per_key AS (
  SELECT usage_date, workspace_id, sku_name,
         CASE WHEN record_type = 'RETRACTION' THEN -usage_quantity ELSE usage_quantity END AS shape_q,
         COUNT(*) FILTER (WHERE record_type = 'ORIGINAL') AS o,
         COUNT(*) FILTER (WHERE record_type = 'RETRACTION') AS r
  FROM rows
  GROUP BY usage_date, account_id, workspace_id, cloud, sku_name, usage_unit, usage_start_time, usage_end_time, 4
)
SELECT usage_date, workspace_id, sku_name,
       CAST(SUM(o) AS BIGINT) AS original_records,
       CAST(SUM(r) AS BIGINT) AS retraction_records,
       CAST(SUM(least(o, r)) AS BIGINT) AS paired_retractions,
       CAST(SUM(r - least(o, r)) AS BIGINT) AS unpaired_retractions,
       CAST(SUM(-shape_q * r) AS DECIMAL(38,6)) AS retracted_quantity,
       CAST(SUM(-shape_q * (r - least(o, r))) AS DECIMAL(38,6)) AS unpaired_quantity
FROM per_key
GROUP BY 1, 2, 3
