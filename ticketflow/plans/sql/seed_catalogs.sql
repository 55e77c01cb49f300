-- The stored catalogs plus the default seed rows whose code no stored row has,
-- numbered after the largest stored id in seed-list order.
WITH seed AS (
  SELECT * FROM (VALUES
    ('statuses', 0, 'pendiente', 'Pendiente'), ('statuses', 1, 'asignada', 'Asignada'),
    ('statuses', 2, 'en_proceso', 'En Proceso'), ('statuses', 3, 'resuelta', 'Resuelta'),
    ('statuses', 4, 'cerrada', 'Cerrada'), ('statuses', 5, 'cancelada', 'Cancelada'),
    ('priorities', 0, 'baja', 'Baja'), ('priorities', 1, 'media', 'Media'),
    ('priorities', 2, 'alta', 'Alta'), ('priorities', 3, 'urgente', 'Urgente'),
    ('categories', 0, 'infraestructura', 'Infraestructura'), ('categories', 1, 'tecnologia', 'Tecnología'),
    ('categories', 2, 'servicios', 'Servicios'), ('categories', 3, 'seguridad', 'Seguridad'),
    ('categories', 4, 'limpieza', 'Limpieza'), ('categories', 5, 'otros', 'Otros'),
    ('locations', 0, 'edificio_a_p1', 'Edificio A - Piso 1'), ('locations', 1, 'edificio_a_p2', 'Edificio A - Piso 2'),
    ('locations', 2, 'edificio_b_p1', 'Edificio B - Piso 1'), ('locations', 3, 'biblioteca', 'Biblioteca Central'),
    ('locations', 4, 'cafeteria', 'Cafetería'), ('locations', 5, 'laboratorio_1', 'Laboratorio de Cómputo 1'),
    ('locations', 6, 'laboratorio_2', 'Laboratorio de Cómputo 2'), ('locations', 7, 'auditorio', 'Auditorio Principal')
  ) AS t(catalog, pos, code, name)
),
stored AS (
  SELECT 'statuses' AS catalog, id, code, name, active FROM statuses
  UNION ALL SELECT 'priorities', id, code, name, active FROM priorities
  UNION ALL SELECT 'categories', id, code, name, active FROM categories
  UNION ALL SELECT 'locations', id, code, name, active FROM locations
),
top AS (SELECT catalog, max(id) AS top FROM stored GROUP BY catalog),
absent AS (
  SELECT s.* FROM seed s
  WHERE NOT EXISTS (SELECT 1 FROM stored x WHERE x.catalog = s.catalog AND x.code = s.code)
)
SELECT catalog, id, code, name, active FROM stored
UNION ALL
SELECT a.catalog,
       CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY a.catalog ORDER BY a.pos) AS INTEGER),
       a.code, a.name, true
FROM absent a LEFT JOIN top t ON t.catalog = a.catalog
