-- Final hourly interactions and distinct users per workspace.
SELECT date_trunc('hour', timezone('UTC', event_time)) AS event_hour_utc, workspace_id,
       CAST(COUNT(*) AS BIGINT) AS assistant_events, CAST(COUNT(DISTINCT initiated_by) AS BIGINT) AS distinct_users
FROM assistant_events
GROUP BY 1, 2
