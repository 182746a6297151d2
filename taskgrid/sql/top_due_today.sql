-- First five tasks due today, any status.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END, due_date NULLS LAST, id) AS position, id, title, priority, status, CASE WHEN assigned_to IS NULL OR assigned_to = '' THEN '—' ELSE assigned_to END AS assigned_to
  FROM tasks WHERE due_date = DATE '2025-03-17') WHERE position <= 5
