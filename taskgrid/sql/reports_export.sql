-- Rows written per report of the Reports page.
SELECT 'office_tasks' AS report, 'office_tasks_2025-03-17' AS file_stem, count(*) AS rows FROM tasks
UNION ALL
SELECT 'completed_tasks', 'completed_tasks_2025-03-17', count(*) FILTER (WHERE status = 'Completed') FROM tasks
UNION ALL
SELECT 'pending_tasks', 'pending_tasks_2025-03-17', count(*) FILTER (WHERE status = 'Pending') FROM tasks
