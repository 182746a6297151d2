-- Open tasks (list rule) due before the reporting day.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE due_date < DATE '2025-03-17' AND (status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled'))
