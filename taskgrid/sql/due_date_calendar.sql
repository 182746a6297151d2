-- Dashboard-active tasks due on each of the next eight days.
SELECT CAST(d.due_date AS DATE) AS due_date, count(t.id) AS open_tasks
FROM (SELECT CAST(DATE '2025-03-17' + CAST(i AS INTEGER) AS DATE) AS due_date FROM range(8) r(i)) d
LEFT JOIN (SELECT id, due_date FROM tasks WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled'))) t ON t.due_date = d.due_date
GROUP BY d.due_date
