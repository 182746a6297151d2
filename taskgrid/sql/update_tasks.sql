-- Latest update per task applied to the table.
WITH u AS (SELECT id, arg_max(struct_pack(title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, changed_at), seq) AS u
           FROM task_changes WHERE op = 'update' GROUP BY id)
SELECT t.id, CASE WHEN u.id IS NULL THEN t.title ELSE u.u.title END AS title, CASE WHEN u.id IS NULL THEN t.description ELSE u.u.description END AS description, CASE WHEN u.id IS NULL THEN t.department ELSE u.u.department END AS department, CASE WHEN u.id IS NULL THEN t.assigned_to ELSE u.u.assigned_to END AS assigned_to, CASE WHEN u.id IS NULL THEN t.priority ELSE u.u.priority END AS priority, CASE WHEN u.id IS NULL THEN t.start_date ELSE u.u.start_date END AS start_date, CASE WHEN u.id IS NULL THEN t.due_date ELSE u.u.due_date END AS due_date, CASE WHEN u.id IS NULL THEN t.follow_up_date ELSE u.u.follow_up_date END AS follow_up_date, CASE WHEN u.id IS NULL THEN t.status ELSE u.u.status END AS status, CASE WHEN u.id IS NULL THEN t.remarks ELSE u.u.remarks END AS remarks,
       t.created_at, CASE WHEN u.id IS NULL THEN t.updated_at ELSE u.u.changed_at END AS updated_at
FROM tasks t LEFT JOIN u ON t.id = u.id
