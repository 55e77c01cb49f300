SELECT CAST(row_number() OVER (ORDER BY name COLLATE es, id) AS INTEGER) AS position,
       id, code, name
FROM categories WHERE active
