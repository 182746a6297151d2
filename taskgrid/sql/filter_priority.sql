-- Tasks whose priority equals 'Urgent' exactly.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE priority = 'Urgent'
