WITH as_owner AS (SELECT 'hr_owner' AS login_name, * FROM departments)
SELECT login_name, 'full' AS request, * EXCLUDE (login_name)
FROM (SELECT * FROM {{rls_departments_head}} h UNION SELECT * FROM as_owner)
UNION ALL
SELECT login_name, 'directory', dept_name, dept_no, head_fio, NULL, NULL, NULL
FROM (SELECT * FROM {{visible_departments}} v UNION SELECT login_name, dept_name, dept_no, head_fio FROM as_owner)
