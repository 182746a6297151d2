-- Card highlight class per task.
SELECT id, CASE WHEN coalesce(due_date IS NOT NULL AND due_date < DATE '2025-03-17' AND (status IS NULL OR status NOT IN ('Completed', 'Cancelled')), false) THEN 'Overdue' WHEN priority IN ('Low', 'Medium', 'High', 'Urgent') THEN priority ELSE 'Neutral' END AS attention FROM tasks
