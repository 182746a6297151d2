-- Completed tasks in worklist order.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at, row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END, due_date NULLS LAST, id) AS position FROM tasks WHERE status = 'Completed'
