SELECT l.login_name, count(v.fio) AS n
FROM (SELECT DISTINCT login_name FROM role_members WHERE role_name IN ('role_head', 'role_employee')) l
LEFT JOIN {{visible_assignments}} v ON v.login_name = l.login_name AND dept_no = 1 AND position = 'Technician'
GROUP BY l.login_name
