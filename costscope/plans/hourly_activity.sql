-- Interaction counts per hour, workspace, user and client.
SELECT event_date,
       date_trunc('hour', timezone('UTC', event_time)) AS event_hour_utc,
       account_id, workspace_id,
       initiated_by AS user_name,
       COALESCE(user_agent, 'Unknown') AS user_agent,
       CAST(COUNT(*) AS BIGINT) AS assistant_events
FROM assistant_events
WHERE event_date BETWEEN $as_of - ($days - 1) AND $as_of
  AND ($workspace_id IS NULL OR workspace_id = $workspace_id)
GROUP BY 1, 2, 3, 4, 5, 6
