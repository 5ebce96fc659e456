-- Record ids delivered more than once, and whether all copies are the same row.
WITH g AS (SELECT record_id, COUNT(*) AS copies FROM billing_usage GROUP BY record_id HAVING COUNT(*) > 1),
variants AS (SELECT record_id, COUNT(*) AS v FROM (SELECT DISTINCT * FROM billing_usage) GROUP BY record_id)
SELECT g.record_id, CAST(g.copies AS BIGINT) AS copies, v.v = 1 AS identical
FROM g JOIN variants v ON v.record_id IS NOT DISTINCT FROM g.record_id
