-- Active / Completed tab per task.
SELECT id, CASE WHEN status IS NOT DISTINCT FROM 'Completed' THEN 'completed' ELSE 'active' END AS tab FROM tasks
