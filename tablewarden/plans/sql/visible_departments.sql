-- Each login's departments under both policies.
SELECT login_name, dept_name, dept_no, head_fio FROM {{rls_departments_head}} h
UNION
SELECT * FROM {{rls_departments_employee}} e
