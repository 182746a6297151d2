-- Row count of each Follow-up tab.
SELECT 'follow_up_today' AS tab, count(*) FILTER (WHERE follow_up_date = DATE '2025-03-17') AS tasks FROM tasks
UNION ALL
SELECT 'overdue', count(*) FILTER (WHERE due_date < DATE '2025-03-17' AND status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled')) FROM tasks
UNION ALL
SELECT 'approvals', count(*) FILTER (WHERE department = 'Management Approval' AND coalesce(status IN ('Not Started', 'In Progress', 'Pending'), false)) FROM tasks
