SELECT email, min(id) AS id, arg_min_null(full_name, id) AS full_name
FROM users GROUP BY email
