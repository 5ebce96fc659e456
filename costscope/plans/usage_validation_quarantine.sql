-- Failed checks per record id, with the number of failing rows.
WITH c AS (
  SELECT record_id,
         (record_id IS NULL OR account_id IS NULL OR workspace_id IS NULL OR sku_name IS NULL OR cloud IS NULL
          OR usage_start_time IS NULL OR usage_end_time IS NULL OR usage_date IS NULL OR ingestion_date IS NULL
          OR usage_unit IS NULL OR usage_quantity IS NULL OR record_type IS NULL OR billing_origin_product IS NULL) AS required,
         COALESCE(usage_end_time < usage_start_time, FALSE) AS end_before_start,
         COALESCE(usage_date <> CAST(timezone('UTC', usage_start_time) AS DATE), FALSE) AS date_mismatch,
         COALESCE(ingestion_date < usage_date, FALSE) AS ingested_early,
         COALESCE(record_type NOT IN ('ORIGINAL', 'RETRACTION', 'RESTATEMENT'), FALSE) AS bad_type,
         COALESCE((record_type = 'RETRACTION' AND usage_quantity > 0)
                  OR (record_type IN ('ORIGINAL', 'RESTATEMENT') AND usage_quantity < 0), FALSE) AS sign
  FROM billing_usage
),
f AS (
  SELECT record_id, 'required' AS "check" FROM c WHERE required
  UNION ALL SELECT record_id, 'end_before_start' FROM c WHERE end_before_start
  UNION ALL SELECT record_id, 'date_mismatch' FROM c WHERE date_mismatch
  UNION ALL SELECT record_id, 'ingested_early' FROM c WHERE ingested_early
  UNION ALL SELECT record_id, 'record_type' FROM c WHERE bad_type
  UNION ALL SELECT record_id, 'sign' FROM c WHERE sign
)
SELECT record_id, "check", CAST(COUNT(*) AS BIGINT) AS failing_rows FROM f GROUP BY 1, 2
