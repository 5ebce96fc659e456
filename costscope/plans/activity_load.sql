-- Every event row, repeats kept.
SELECT event_id, account_id, workspace_id, timezone('UTC', event_time) AS event_time, event_date, initiated_by, user_agent
FROM assistant_events
