-- The eight dashboard counters per department.
SELECT department, count(*) AS total, count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled'))) AS pending, count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND due_date < DATE '2025-03-17') AS overdue, count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND priority IN ('High', 'Urgent')) AS high_pri, count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND due_date = DATE '2025-03-17') AS due_today, count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND due_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-17' + 7) AS due_week, count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND follow_up_date = DATE '2025-03-17') AS follow_today FROM tasks GROUP BY department
