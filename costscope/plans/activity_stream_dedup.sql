-- One row per event id; copies of an id are identical rows.
SELECT DISTINCT event_id, account_id, workspace_id, timezone('UTC', event_time) AS event_time, event_date, initiated_by, user_agent
FROM assistant_events
