-- The interaction log's declared columns.
SELECT event_id, account_id, workspace_id, event_time, event_date, initiated_by, user_agent FROM assistant_events
