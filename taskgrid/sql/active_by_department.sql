-- Listed-open tasks per department, largest first.
SELECT department, active_tasks, row_number() OVER (ORDER BY active_tasks DESC, department) AS position
FROM (SELECT department, count(*) AS active_tasks FROM tasks
      WHERE coalesce(status IN ('Not Started', 'In Progress', 'Pending'), false) AND department IS NOT NULL GROUP BY department)
