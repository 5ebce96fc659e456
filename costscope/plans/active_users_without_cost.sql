-- Users with in-window events and no in-window billed usage in the same workspace.
SELECT e.workspace_id, e.initiated_by AS user_name,
       CAST(COUNT(*) AS BIGINT) AS assistant_events, timezone('UTC', MAX(e.event_time)) AS last_event_time
FROM assistant_events e
WHERE e.event_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR workspace_id = $workspace_id)
  AND e.initiated_by IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM billing_usage u
    WHERE u.billing_origin_product = $product AND u.usage_date BETWEEN $as_of - ($days - 1) AND $as_of
    AND ($workspace_id IS NULL OR u.workspace_id = $workspace_id)
      AND u.workspace_id = e.workspace_id AND u.identity_metadata.run_as = e.initiated_by)
GROUP BY 1, 2
