-- Counts per non-blank assignee.
SELECT assigned_to,
       count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled'))) AS open_tasks,
       count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND due_date < DATE '2025-03-17') AS overdue,
       count(*) FILTER (WHERE (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AND due_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-17' + 7) AS due_week,
       count(*) FILTER (WHERE status = 'Completed') AS completed
FROM tasks WHERE NOT (assigned_to IS NULL OR regexp_replace(assigned_to, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') GROUP BY assigned_to
