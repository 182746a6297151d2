-- Tasks named by a complete click become Completed.
WITH c AS (SELECT id, max(changed_at) AS at FROM task_changes WHERE op = 'complete' GROUP BY id)
SELECT t.id, t.title, t.description, t.department, t.assigned_to, t.priority, t.start_date, t.due_date,
       t.follow_up_date, CASE WHEN c.id IS NULL THEN t.status ELSE 'Completed' END AS status, t.remarks,
       t.created_at, coalesce(c.at, t.updated_at) AS updated_at
FROM tasks t LEFT JOIN c ON t.id = c.id
