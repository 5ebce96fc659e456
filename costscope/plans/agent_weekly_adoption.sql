-- Weekly agents in use per workspace and agents used there for the first time.
WITH rows_ AS (
  SELECT CAST(date_trunc('week', usage_date) AS DATE) AS week_start, workspace_id,
         usage_metadata.assistant.agent_id AS agent_id
  FROM billing_usage WHERE billing_origin_product = $product AND usage_metadata.assistant.agent_id IS NOT NULL
),
firsts AS (SELECT workspace_id, agent_id, MIN(week_start) AS first_week FROM rows_ GROUP BY 1, 2)
SELECT r.week_start, r.workspace_id,
       CAST(COUNT(DISTINCT r.agent_id) AS BIGINT) AS active_agents,
       CAST(COUNT(DISTINCT CASE WHEN f.first_week = r.week_start THEN r.agent_id END) AS BIGINT) AS new_agents,
       CAST(COUNT(*) AS BIGINT) AS billing_records
FROM rows_ r JOIN firsts f ON f.workspace_id IS NOT DISTINCT FROM r.workspace_id AND f.agent_id = r.agent_id
GROUP BY 1, 2
