-- Open tasks (list rule) due within the eight days from the reporting day.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE due_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-17' + 7 AND (status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled'))
