-- Every overdue task (list rule) with days late.
SELECT row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END, due_date NULLS LAST, id) AS position, id, title, CAST(DATE '2025-03-17' - due_date AS BIGINT) AS days_late,
       CASE WHEN assigned_to IS NULL OR assigned_to = '' THEN '—' ELSE assigned_to END AS assigned_to, CASE WHEN department IS NULL OR department = '' THEN '—' ELSE department END AS department, due_date
FROM tasks WHERE due_date < DATE '2025-03-17' AND (status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled'))
