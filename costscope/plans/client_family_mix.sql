-- Daily interactions and users per client family from the user agent.
SELECT event_date,
       CASE WHEN user_agent IS NULL OR regexp_replace(user_agent, '^\s+|\s+$$', '', 'g') = '' THEN 'Unknown'
            ELSE lower(regexp_replace(split_part(user_agent, '/', 1), '^\s+|\s+$$', '', 'g')) END AS client_family,
       CAST(COUNT(*) AS BIGINT) AS assistant_events,
       CAST(COUNT(DISTINCT initiated_by) AS BIGINT) AS distinct_users
FROM assistant_events
GROUP BY 1, 2
