WITH c AS (SELECT DISTINCT seq, op, title, description, assignee_id, status_code, content FROM commands),
e AS (
  SELECT seq, op,
    CASE
      WHEN op = 'create' THEN list_filter([
        CASE WHEN title IS NULL THEN 'title_missing' END,
        CASE WHEN length(title) = 0 OR length(title) > 200 THEN 'title_length' END,
        CASE WHEN description IS NULL THEN 'description_missing' END,
        CASE WHEN description = '' THEN 'description_empty' END], lambda x: x IS NOT NULL)
      WHEN op = 'update' THEN list_filter([
        CASE WHEN length(title) = 0 OR length(title) > 200 THEN 'title_length' END,
        CASE WHEN description = '' THEN 'description_empty' END], lambda x: x IS NOT NULL)
      WHEN op = 'assign' THEN list_filter([CASE WHEN assignee_id IS NULL THEN 'assignee_missing' END], lambda x: x IS NOT NULL)
      WHEN op = 'set_status' THEN list_filter([CASE WHEN status_code IS NULL THEN 'status_missing' END], lambda x: x IS NOT NULL)
      WHEN op = 'comment' THEN list_filter([
        CASE WHEN content IS NULL THEN 'content_missing' END,
        CASE WHEN content = '' THEN 'content_empty' END], lambda x: x IS NOT NULL)
      WHEN op = 'delete' THEN []::VARCHAR[]
      ELSE ['unknown_op'] END AS errors
  FROM c
)
SELECT seq, op, list_sort(errors) AS errors, len(errors) = 0 AS valid FROM e
