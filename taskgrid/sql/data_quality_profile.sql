-- Nulls, blanks and off-vocabulary values per column.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_count, count(*) FILTER (WHERE title IS NOT NULL AND (title IS NULL OR regexp_replace(title, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS null_count, count(*) FILTER (WHERE description IS NOT NULL AND (description IS NULL OR regexp_replace(description, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS null_count, count(*) FILTER (WHERE department IS NOT NULL AND (department IS NULL OR regexp_replace(department, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, count(*) FILTER (WHERE department IS NOT NULL AND department NOT IN ('Accounts', 'HR', 'Purchase', 'Sales', 'Supplier Follow-up', 'Customer Follow-up', 'VAT / Tax', 'Cheque / Payment', 'Insurance', 'License / Renewal', 'Management Approval', 'General Office Work')) AS off_list_count FROM tasks
UNION ALL
SELECT 'assigned_to' AS column_name, count(*) FILTER (WHERE assigned_to IS NULL) AS null_count, count(*) FILTER (WHERE assigned_to IS NOT NULL AND (assigned_to IS NULL OR regexp_replace(assigned_to, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'priority' AS column_name, count(*) FILTER (WHERE priority IS NULL) AS null_count, count(*) FILTER (WHERE priority IS NOT NULL AND (priority IS NULL OR regexp_replace(priority, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, count(*) FILTER (WHERE priority IS NOT NULL AND priority NOT IN ('Low', 'Medium', 'High', 'Urgent')) AS off_list_count FROM tasks
UNION ALL
SELECT 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'due_date' AS column_name, count(*) FILTER (WHERE due_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'follow_up_date' AS column_name, count(*) FILTER (WHERE follow_up_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) FILTER (WHERE status IS NOT NULL AND (status IS NULL OR regexp_replace(status, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Not Started', 'In Progress', 'Pending', 'Completed', 'Cancelled')) AS off_list_count FROM tasks
UNION ALL
SELECT 'remarks' AS column_name, count(*) FILTER (WHERE remarks IS NULL) AS null_count, count(*) FILTER (WHERE remarks IS NOT NULL AND (remarks IS NULL OR regexp_replace(remarks, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
UNION ALL
SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS off_list_count FROM tasks
