-- Row counts of every list for the reporting day.
SELECT count(*) FILTER (WHERE follow_up_date = DATE '2025-03-17') AS follow_up_today,
       count(*) FILTER (WHERE due_date < DATE '2025-03-17' AND (status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled'))) AS overdue_list,
       count(*) FILTER (WHERE department = 'Management Approval' AND coalesce(status IN ('Not Started', 'In Progress', 'Pending'), false)) AS approvals,
       count(*) FILTER (WHERE status = 'Completed') AS completed_report,
       count(*) FILTER (WHERE status = 'Pending') AS pending_report,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Completed') AS active_tab,
       count(*) FILTER (WHERE status IS NOT DISTINCT FROM 'Completed') AS completed_tab
FROM tasks
