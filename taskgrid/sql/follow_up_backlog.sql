-- Missed follow-ups on open tasks (list rule), per department.
SELECT department, count(*) AS missed_follow_ups, min(follow_up_date) AS oldest_follow_up
FROM tasks
WHERE follow_up_date < DATE '2025-03-17' AND status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled')
GROUP BY department
