-- Billing rows of one product, optionally of one surface.
SELECT record_id, billing_origin_product, usage_metadata.assistant.surface AS surface
FROM billing_usage
WHERE billing_origin_product = $product
  AND ($surface IS NULL OR usage_metadata.assistant.surface = $surface)
