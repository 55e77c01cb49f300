SELECT CAST(row_number() OVER (ORDER BY sort_order, id) AS INTEGER) AS position,
       id, code, name, sort_order, active
FROM statuses WHERE active
