-- Exact distinct users, workspaces and agents per usage date.
SELECT usage_date,
       CAST(COUNT(DISTINCT identity_metadata.run_as) AS BIGINT) AS distinct_users,
       CAST(COUNT(DISTINCT workspace_id) AS BIGINT) AS distinct_workspaces,
       CAST(COUNT(DISTINCT usage_metadata.assistant.agent_id) AS BIGINT) AS distinct_agents
FROM billing_usage
WHERE billing_origin_product = $product
GROUP BY 1
