-- Export widths: longest text (header included) plus four, at most forty.
SELECT 'id' AS column_name, CAST(least(greatest(2, coalesce(max(length(CAST(id AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'title' AS column_name, CAST(least(greatest(5, coalesce(max(length(CAST(title AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'description' AS column_name, CAST(least(greatest(11, coalesce(max(length(CAST(description AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'department' AS column_name, CAST(least(greatest(10, coalesce(max(length(CAST(department AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'assigned_to' AS column_name, CAST(least(greatest(11, coalesce(max(length(CAST(assigned_to AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'priority' AS column_name, CAST(least(greatest(8, coalesce(max(length(CAST(priority AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'start_date' AS column_name, CAST(least(greatest(10, coalesce(max(length(strftime(start_date, '%Y-%m-%d'))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'due_date' AS column_name, CAST(least(greatest(8, coalesce(max(length(strftime(due_date, '%Y-%m-%d'))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'follow_up_date' AS column_name, CAST(least(greatest(14, coalesce(max(length(strftime(follow_up_date, '%Y-%m-%d'))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'status' AS column_name, CAST(least(greatest(6, coalesce(max(length(CAST(status AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'remarks' AS column_name, CAST(least(greatest(7, coalesce(max(length(CAST(remarks AS VARCHAR))), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'created_at' AS column_name, CAST(least(greatest(10, coalesce(max(length(CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f') END)), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
UNION ALL
SELECT 'updated_at' AS column_name, CAST(least(greatest(10, coalesce(max(length(CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f') END)), 0)) + 4, 40) AS INTEGER) AS width FROM tasks
