-- Tasks whose title, description or assignee matches 'invoice' (case ignored).
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE coalesce(regexp_matches(lower(title), 'invoice') OR regexp_matches(lower(description), 'invoice') OR regexp_matches(lower(assigned_to), 'invoice'), false)
