-- One row per record id; copies of an id are identical rows.
SELECT DISTINCT record_id, account_id, workspace_id, sku_name, cloud,
       timezone('UTC', usage_start_time) AS usage_start_time, timezone('UTC', usage_end_time) AS usage_end_time,
       usage_date, ingestion_date, usage_unit, usage_quantity, usage_type, record_type, billing_origin_product,
       identity_metadata.run_as AS run_as,
       usage_metadata.assistant.surface AS surface, usage_metadata.assistant.channel AS channel,
       usage_metadata.assistant.agent_id AS agent_id, product_features.assistant.offering_type AS offering_type
FROM billing_usage
