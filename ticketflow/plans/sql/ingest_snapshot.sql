-- Per table: input rows, distinct rows that pass every record rule, and distinct
-- rows that break one (required column null, text over its length, a key held by
-- several distinct rows, a reference to no row).
WITH d_statuses AS (SELECT DISTINCT * FROM statuses),
dup_statuses AS (SELECT id FROM d_statuses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_statuses AS (SELECT count(*) AS n FROM d_statuses
  WHERE id IS NULL
        OR code IS NULL
        OR name IS NULL
        OR sort_order IS NULL
        OR active IS NULL
        OR created_at IS NULL
        OR length(code) > 20
        OR length(name) > 50
        OR id IN (SELECT id FROM dup_statuses)),
d_priorities AS (SELECT DISTINCT * FROM priorities),
dup_priorities AS (SELECT id FROM d_priorities WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_priorities AS (SELECT count(*) AS n FROM d_priorities
  WHERE id IS NULL
        OR code IS NULL
        OR name IS NULL
        OR level IS NULL
        OR active IS NULL
        OR created_at IS NULL
        OR length(code) > 20
        OR length(name) > 50
        OR length(color) > 7
        OR id IN (SELECT id FROM dup_priorities)),
d_categories AS (SELECT DISTINCT * FROM categories),
dup_categories AS (SELECT id FROM d_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_categories AS (SELECT count(*) AS n FROM d_categories
  WHERE id IS NULL
        OR code IS NULL
        OR name IS NULL
        OR active IS NULL
        OR created_at IS NULL
        OR length(code) > 50
        OR length(name) > 100
        OR id IN (SELECT id FROM dup_categories)),
d_locations AS (SELECT DISTINCT * FROM locations),
dup_locations AS (SELECT id FROM d_locations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_locations AS (SELECT count(*) AS n FROM d_locations
  WHERE id IS NULL
        OR code IS NULL
        OR name IS NULL
        OR active IS NULL
        OR created_at IS NULL
        OR length(code) > 50
        OR length(name) > 200
        OR length(building) > 100
        OR length(floor) > 20
        OR id IN (SELECT id FROM dup_locations)),
d_users AS (SELECT DISTINCT * FROM users),
dup_users AS (SELECT id FROM d_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_users AS (SELECT count(*) AS n FROM d_users
  WHERE id IS NULL
        OR email IS NULL
        OR role IS NULL
        OR active IS NULL
        OR created_at IS NULL
        OR length(id) > 100
        OR length(email) > 255
        OR length(full_name) > 200
        OR length(role) > 50
        OR id IN (SELECT id FROM dup_users)),
d_tickets AS (SELECT DISTINCT * FROM tickets),
dup_tickets AS (SELECT id FROM d_tickets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_tickets AS (SELECT count(*) AS n FROM d_tickets
  WHERE id IS NULL
        OR title IS NULL
        OR description IS NULL
        OR status_id IS NULL
        OR priority_id IS NULL
        OR reporter_id IS NULL
        OR created_at IS NULL
        OR length(title) > 200
        OR length(reporter_id) > 100
        OR length(assignee_id) > 100
        OR length(room_id) > 100
        OR id IN (SELECT id FROM dup_tickets)
        OR (status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM statuses r WHERE r.id = d_tickets.status_id))
        OR (priority_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM priorities r WHERE r.id = d_tickets.priority_id))
        OR (category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories r WHERE r.id = d_tickets.category_id))
        OR (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations r WHERE r.id = d_tickets.location_id))),
d_history AS (SELECT DISTINCT * FROM history),
dup_history AS (SELECT id FROM d_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_history AS (SELECT count(*) AS n FROM d_history
  WHERE id IS NULL
        OR ticket_id IS NULL
        OR action IS NULL
        OR user_id IS NULL
        OR changed_at IS NULL
        OR length(action) > 100
        OR length(user_id) > 100
        OR id IN (SELECT id FROM dup_history)
        OR (ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets r WHERE r.id = d_history.ticket_id))),
d_comments AS (SELECT DISTINCT * FROM comments),
dup_comments AS (SELECT id FROM d_comments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_comments AS (SELECT count(*) AS n FROM d_comments
  WHERE id IS NULL
        OR ticket_id IS NULL
        OR user_id IS NULL
        OR content IS NULL
        OR is_internal IS NULL
        OR created_at IS NULL
        OR length(user_id) > 100
        OR id IN (SELECT id FROM dup_comments)
        OR (ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets r WHERE r.id = d_comments.ticket_id))),
d_attachments AS (SELECT DISTINCT * FROM attachments),
dup_attachments AS (SELECT id FROM d_attachments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
bad_attachments AS (SELECT count(*) AS n FROM d_attachments
  WHERE id IS NULL
        OR ticket_id IS NULL
        OR file_name IS NULL
        OR storage_path IS NULL
        OR user_id IS NULL
        OR created_at IS NULL
        OR length(file_name) > 255
        OR length(mime_type) > 100
        OR length(user_id) > 100
        OR id IN (SELECT id FROM dup_attachments)
        OR (ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets r WHERE r.id = d_attachments.ticket_id))),
d_commands AS (SELECT DISTINCT * FROM commands),
bad_commands AS (SELECT count(*) AS n FROM d_commands
  WHERE seq IS NULL OR ts IS NULL OR op IS NULL OR op NOT IN ('create', 'update', 'assign', 'set_status', 'comment', 'delete'))
SELECT 'statuses' AS "table", (SELECT count(*) FROM statuses) AS rows_read,
       (SELECT count(*) FROM d_statuses) - (SELECT n FROM bad_statuses) AS rows_kept,
       (SELECT n FROM bad_statuses) AS rows_quarantined
UNION ALL
SELECT 'priorities' AS "table", (SELECT count(*) FROM priorities) AS rows_read,
       (SELECT count(*) FROM d_priorities) - (SELECT n FROM bad_priorities) AS rows_kept,
       (SELECT n FROM bad_priorities) AS rows_quarantined
UNION ALL
SELECT 'categories' AS "table", (SELECT count(*) FROM categories) AS rows_read,
       (SELECT count(*) FROM d_categories) - (SELECT n FROM bad_categories) AS rows_kept,
       (SELECT n FROM bad_categories) AS rows_quarantined
UNION ALL
SELECT 'locations' AS "table", (SELECT count(*) FROM locations) AS rows_read,
       (SELECT count(*) FROM d_locations) - (SELECT n FROM bad_locations) AS rows_kept,
       (SELECT n FROM bad_locations) AS rows_quarantined
UNION ALL
SELECT 'users' AS "table", (SELECT count(*) FROM users) AS rows_read,
       (SELECT count(*) FROM d_users) - (SELECT n FROM bad_users) AS rows_kept,
       (SELECT n FROM bad_users) AS rows_quarantined
UNION ALL
SELECT 'tickets' AS "table", (SELECT count(*) FROM tickets) AS rows_read,
       (SELECT count(*) FROM d_tickets) - (SELECT n FROM bad_tickets) AS rows_kept,
       (SELECT n FROM bad_tickets) AS rows_quarantined
UNION ALL
SELECT 'history' AS "table", (SELECT count(*) FROM history) AS rows_read,
       (SELECT count(*) FROM d_history) - (SELECT n FROM bad_history) AS rows_kept,
       (SELECT n FROM bad_history) AS rows_quarantined
UNION ALL
SELECT 'comments' AS "table", (SELECT count(*) FROM comments) AS rows_read,
       (SELECT count(*) FROM d_comments) - (SELECT n FROM bad_comments) AS rows_kept,
       (SELECT n FROM bad_comments) AS rows_quarantined
UNION ALL
SELECT 'attachments' AS "table", (SELECT count(*) FROM attachments) AS rows_read,
       (SELECT count(*) FROM d_attachments) - (SELECT n FROM bad_attachments) AS rows_kept,
       (SELECT n FROM bad_attachments) AS rows_quarantined
UNION ALL
SELECT 'commands' AS "table", (SELECT count(*) FROM commands) AS rows_read,
       (SELECT count(*) FROM d_commands) - (SELECT n FROM bad_commands) AS rows_kept,
       (SELECT n FROM bad_commands) AS rows_quarantined
