-- Tasks whose assigned_to equals 'Front Office' exactly.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE assigned_to = 'Front Office'
