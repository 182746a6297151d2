-- Tasks whose department equals 'VAT / Tax' exactly.
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM tasks WHERE department = 'VAT / Tax'
