-- NULL attribution fields replaced by their labels.
SELECT record_id,
       COALESCE(identity_metadata.run_as, 'Unattributed') AS user_name,
       COALESCE(usage_metadata.assistant.surface, 'Unknown') AS surface,
       COALESCE(usage_metadata.assistant.channel, 'Unknown') AS channel,
       COALESCE(usage_metadata.assistant.agent_id, 'Not available') AS agent_id,
       COALESCE(product_features.assistant.offering_type, 'Unknown') AS offering_type
FROM billing_usage
WHERE billing_origin_product = $product
