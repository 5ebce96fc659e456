-- One row per record id with the stream's columns.
SELECT DISTINCT record_id, account_id, workspace_id, sku_name, cloud, timezone('UTC', usage_start_time) AS usage_start_time,
       usage_date, ingestion_date, usage_unit, usage_quantity, record_type, billing_origin_product,
       identity_metadata.run_as AS run_as, usage_metadata.assistant.surface AS surface,
       usage_metadata.assistant.channel AS channel, usage_metadata.assistant.agent_id AS agent_id
FROM billing_usage
