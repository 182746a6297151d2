-- Cards of open Management Approval tasks.
SELECT row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END, due_date NULLS LAST, id) AS position, id, title, CASE WHEN assigned_to IS NULL OR assigned_to = '' THEN '—' ELSE assigned_to END AS assigned_to, CASE WHEN department IS NULL OR department = '' THEN '—' ELSE department END AS department, coalesce(strftime(due_date, '%Y-%m-%d'), '—') AS due_date, priority, status, coalesce(due_date IS NOT NULL AND due_date < DATE '2025-03-17' AND (status IS NULL OR status NOT IN ('Completed', 'Cancelled')), false) AS overdue, CASE WHEN coalesce(due_date IS NOT NULL AND due_date < DATE '2025-03-17' AND (status IS NULL OR status NOT IN ('Completed', 'Cancelled')), false) THEN 'Overdue' WHEN priority IN ('Low', 'Medium', 'High', 'Urgent') THEN priority ELSE 'Neutral' END AS attention FROM tasks WHERE department = 'Management Approval' AND coalesce(status IN ('Not Started', 'In Progress', 'Pending'), false)
