-- First five tasks in worklist order.
SELECT * FROM (SELECT row_number() OVER (ORDER BY CASE priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END, due_date NULLS LAST, id) AS position, id FROM tasks) WHERE position <= 5
