-- Record types side by side per day, workspace and SKU.
SELECT usage_date, workspace_id, sku_name,
       CAST(COUNT(*) FILTER (WHERE record_type = 'ORIGINAL') AS BIGINT) AS original_records,
       COALESCE(SUM(usage_quantity) FILTER (WHERE record_type = 'ORIGINAL'), 0) AS original_quantity,
       CAST(COUNT(*) FILTER (WHERE record_type = 'RETRACTION') AS BIGINT) AS retraction_records,
       COALESCE(SUM(usage_quantity) FILTER (WHERE record_type = 'RETRACTION'), 0) AS retraction_quantity,
       CAST(COUNT(*) FILTER (WHERE record_type = 'RESTATEMENT') AS BIGINT) AS restatement_records,
       COALESCE(SUM(usage_quantity) FILTER (WHERE record_type = 'RESTATEMENT'), 0) AS restatement_quantity,
       CAST(COUNT(*) FILTER (WHERE record_type IS NULL OR record_type NOT IN ('ORIGINAL', 'RETRACTION', 'RESTATEMENT')) AS BIGINT) AS other_records,
       SUM(usage_quantity) AS net_quantity
FROM billing_usage WHERE billing_origin_product = $product
GROUP BY 1, 2, 3
