-- Billing rows of one workspace, or of all when none is given.
SELECT record_id, workspace_id, usage_date
FROM billing_usage
WHERE $workspace_id IS NULL OR workspace_id = $workspace_id
