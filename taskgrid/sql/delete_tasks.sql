-- Tasks not named by any delete click.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE id NOT IN (SELECT id FROM task_changes WHERE op = 'delete')
