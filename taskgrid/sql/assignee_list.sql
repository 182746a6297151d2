-- Distinct non-blank assignees in code-point order.
SELECT assigned_to, row_number() OVER (ORDER BY assigned_to) AS position
FROM (SELECT DISTINCT assigned_to FROM tasks WHERE NOT (assigned_to IS NULL OR regexp_replace(assigned_to, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''))
