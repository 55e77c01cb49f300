SELECT CAST(row_number() OVER (ORDER BY building COLLATE es NULLS LAST, floor COLLATE es NULLS LAST,
                                        name COLLATE es NULLS LAST, id) AS INTEGER) AS position,
       id, code, name, building, floor
FROM locations WHERE active
