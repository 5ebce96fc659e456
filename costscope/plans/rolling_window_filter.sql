-- Billing rows whose usage date lies in the window ending at as_of.
SELECT record_id, workspace_id, usage_date, record_type
FROM billing_usage
WHERE usage_date BETWEEN $as_of - ($days - 1) AND $as_of
