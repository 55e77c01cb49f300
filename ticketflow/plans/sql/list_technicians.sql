SELECT id, full_name, email, role FROM users
WHERE active AND role IN ('tecnico', 'administrador')
