-- Fresh ids for accepted submissions in submission order.
SELECT submission_id, (SELECT max(id) FROM tasks) + row_number() OVER (ORDER BY submission_id) AS id
FROM task_submissions WHERE (CASE WHEN (title IS NULL OR regexp_replace(title, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') THEN 'blank_title'
            WHEN (assigned_to IS NULL OR regexp_replace(assigned_to, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') THEN 'blank_assignee'
            WHEN department IS NOT NULL AND department NOT IN ('Accounts', 'HR', 'Purchase', 'Sales', 'Supplier Follow-up', 'Customer Follow-up', 'VAT / Tax', 'Cheque / Payment', 'Insurance', 'License / Renewal', 'Management Approval', 'General Office Work') THEN 'bad_department'
            WHEN priority IS NOT NULL AND priority NOT IN ('Low', 'Medium', 'High', 'Urgent') THEN 'bad_priority'
            WHEN status IS NOT NULL AND status NOT IN ('Not Started', 'In Progress', 'Pending', 'Completed', 'Cancelled') THEN 'bad_status' END) IS NULL
