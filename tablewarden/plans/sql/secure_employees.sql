SELECT * FROM {{rls_employees_head}} h
UNION SELECT * FROM {{rls_employees_self}} s
UNION SELECT 'hr_owner', fio FROM employees
