-- Tasks due on the reporting day, any status.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE due_date = DATE '2025-03-17'
