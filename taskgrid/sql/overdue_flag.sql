-- Dashboard overdue flag per task.
SELECT id, coalesce(due_date IS NOT NULL AND due_date < DATE '2025-03-17' AND (status IS NULL OR status NOT IN ('Completed', 'Cancelled')), false) AS overdue FROM tasks
