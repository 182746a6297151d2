-- Tasks repaired as the edit form does.
SELECT id, title, coalesce(description, '') AS description,
       CASE WHEN department IN ('Accounts', 'HR', 'Purchase', 'Sales', 'Supplier Follow-up', 'Customer Follow-up', 'VAT / Tax', 'Cheque / Payment', 'Insurance', 'License / Renewal', 'Management Approval', 'General Office Work') THEN department ELSE 'Accounts' END AS department,
       coalesce(assigned_to, '') AS assigned_to,
       CASE WHEN priority IN ('Low', 'Medium', 'High', 'Urgent') THEN priority ELSE 'Medium' END AS priority,
       coalesce(start_date, DATE '2025-03-17') AS start_date, coalesce(due_date, DATE '2025-03-17') AS due_date, follow_up_date,
       CASE WHEN status IN ('Not Started', 'In Progress', 'Pending', 'Completed', 'Cancelled') THEN status ELSE 'Not Started' END AS status,
       coalesce(remarks, '') AS remarks, created_at, updated_at,
       (coalesce(department NOT IN ('Accounts', 'HR', 'Purchase', 'Sales', 'Supplier Follow-up', 'Customer Follow-up', 'VAT / Tax', 'Cheque / Payment', 'Insurance', 'License / Renewal', 'Management Approval', 'General Office Work'), true) OR coalesce(priority NOT IN ('Low', 'Medium', 'High', 'Urgent'), true)
        OR coalesce(status NOT IN ('Not Started', 'In Progress', 'Pending', 'Completed', 'Cancelled'), true) OR start_date IS NULL OR due_date IS NULL) AS repaired
FROM tasks
