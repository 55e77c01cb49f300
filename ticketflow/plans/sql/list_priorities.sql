SELECT CAST(row_number() OVER (ORDER BY level, id) AS INTEGER) AS position,
       id, code, name, level, color
FROM priorities WHERE active
