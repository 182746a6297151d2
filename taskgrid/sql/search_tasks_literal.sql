-- Tasks whose title, description or assignee contains '5.0' (case ignored).
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks
WHERE coalesce(contains(lower(title), '5.0') OR contains(lower(description), '5.0') OR contains(lower(assigned_to), '5.0'), false)
