-- Invoices due this week, in worklist order.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at, row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END, due_date NULLS LAST, id) AS position FROM tasks WHERE due_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-17' + 7 AND (status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled')) AND coalesce(regexp_matches(lower(title), 'invoice') OR regexp_matches(lower(description), 'invoice') OR regexp_matches(lower(assigned_to), 'invoice'), false)
