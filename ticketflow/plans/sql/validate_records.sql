WITH r AS (
  SELECT 'users' AS "table", id AS row_id, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id_missing' END, CASE WHEN email IS NULL THEN 'email_missing' END,
    CASE WHEN role IS NULL THEN 'role_missing' END, CASE WHEN length(id) > 100 THEN 'id_length' END,
    CASE WHEN length(email) > 255 THEN 'email_length' END, CASE WHEN length(role) > 50 THEN 'role_length' END,
    CASE WHEN length(full_name) > 200 THEN 'full_name_length' END], lambda x: x IS NOT NULL)) AS rule
  FROM users
  UNION ALL
  SELECT 'statuses', CAST(id AS VARCHAR), unnest(list_filter([
    CASE WHEN code IS NULL THEN 'code_missing' END, CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN length(code) > 20 THEN 'code_length' END, CASE WHEN length(name) > 50 THEN 'name_length' END],
    lambda x: x IS NOT NULL)) FROM statuses
  UNION ALL
  SELECT 'priorities', CAST(id AS VARCHAR), unnest(list_filter([
    CASE WHEN code IS NULL THEN 'code_missing' END, CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN length(code) > 20 THEN 'code_length' END, CASE WHEN length(name) > 50 THEN 'name_length' END,
    CASE WHEN length(color) > 7 THEN 'color_length' END], lambda x: x IS NOT NULL)) FROM priorities
  UNION ALL
  SELECT 'categories', CAST(id AS VARCHAR), unnest(list_filter([
    CASE WHEN code IS NULL THEN 'code_missing' END, CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN length(code) > 50 THEN 'code_length' END, CASE WHEN length(name) > 100 THEN 'name_length' END],
    lambda x: x IS NOT NULL)) FROM categories
  UNION ALL
  SELECT 'locations', CAST(id AS VARCHAR), unnest(list_filter([
    CASE WHEN code IS NULL THEN 'code_missing' END, CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN length(code) > 50 THEN 'code_length' END, CASE WHEN length(name) > 200 THEN 'name_length' END,
    CASE WHEN length(building) > 100 THEN 'building_length' END, CASE WHEN length(floor) > 20 THEN 'floor_length' END],
    lambda x: x IS NOT NULL)) FROM locations
)
SELECT DISTINCT "table", row_id, rule FROM r
