SELECT 'tickets' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM tickets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tickets', 'not_null', 'id', count(*) FROM tickets WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tickets', 'not_null', 'title', count(*) FROM tickets WHERE title IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tickets', 'not_null', 'description', count(*) FROM tickets WHERE description IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tickets', 'not_null', 'status_id', count(*) FROM tickets WHERE status_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tickets', 'not_null', 'priority_id', count(*) FROM tickets WHERE priority_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tickets', 'not_null', 'reporter_id', count(*) FROM tickets WHERE reporter_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tickets', 'not_null', 'created_at', count(*) FROM tickets WHERE created_at IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'history' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'history', 'not_null', 'id', count(*) FROM history WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'history', 'not_null', 'ticket_id', count(*) FROM history WHERE ticket_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'history', 'not_null', 'action', count(*) FROM history WHERE action IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'history', 'not_null', 'user_id', count(*) FROM history WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'history', 'not_null', 'changed_at', count(*) FROM history WHERE changed_at IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'comments' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM comments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'comments', 'not_null', 'id', count(*) FROM comments WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'comments', 'not_null', 'ticket_id', count(*) FROM comments WHERE ticket_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'comments', 'not_null', 'user_id', count(*) FROM comments WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'comments', 'not_null', 'content', count(*) FROM comments WHERE content IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'comments', 'not_null', 'is_internal', count(*) FROM comments WHERE is_internal IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'comments', 'not_null', 'created_at', count(*) FROM comments WHERE created_at IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'attachments' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM attachments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'attachments', 'not_null', 'id', count(*) FROM attachments WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'attachments', 'not_null', 'ticket_id', count(*) FROM attachments WHERE ticket_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'attachments', 'not_null', 'file_name', count(*) FROM attachments WHERE file_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'attachments', 'not_null', 'storage_path', count(*) FROM attachments WHERE storage_path IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'attachments', 'not_null', 'user_id', count(*) FROM attachments WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'attachments', 'not_null', 'created_at', count(*) FROM attachments WHERE created_at IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'users' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users', 'not_null', 'id', count(*) FROM users WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'users', 'not_null', 'email', count(*) FROM users WHERE email IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'users', 'not_null', 'role', count(*) FROM users WHERE role IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'users', 'not_null', 'active', count(*) FROM users WHERE active IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'statuses' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM statuses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'statuses', 'unique_code', code, count(*) FROM statuses WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'statuses', 'not_null', 'id', count(*) FROM statuses WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'statuses', 'not_null', 'code', count(*) FROM statuses WHERE code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'statuses', 'not_null', 'name', count(*) FROM statuses WHERE name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'statuses', 'not_null', 'active', count(*) FROM statuses WHERE active IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'priorities' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM priorities WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'priorities', 'unique_code', code, count(*) FROM priorities WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'priorities', 'not_null', 'id', count(*) FROM priorities WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'priorities', 'not_null', 'code', count(*) FROM priorities WHERE code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'priorities', 'not_null', 'name', count(*) FROM priorities WHERE name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'priorities', 'not_null', 'active', count(*) FROM priorities WHERE active IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'categories' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'categories', 'unique_code', code, count(*) FROM categories WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'categories', 'not_null', 'id', count(*) FROM categories WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'categories', 'not_null', 'code', count(*) FROM categories WHERE code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'categories', 'not_null', 'name', count(*) FROM categories WHERE name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'categories', 'not_null', 'active', count(*) FROM categories WHERE active IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'locations' AS "table", 'primary_key' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM locations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'locations', 'unique_code', code, count(*) FROM locations WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'locations', 'not_null', 'id', count(*) FROM locations WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'locations', 'not_null', 'code', count(*) FROM locations WHERE code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'locations', 'not_null', 'name', count(*) FROM locations WHERE name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'locations', 'not_null', 'active', count(*) FROM locations WHERE active IS NULL HAVING count(*) > 0
