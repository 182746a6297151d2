-- Worklist rank of each priority.
SELECT id, CAST(CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END AS INTEGER) AS priority_rank FROM tasks
