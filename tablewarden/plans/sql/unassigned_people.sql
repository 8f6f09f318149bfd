SELECT fio, fio IN (SELECT fio FROM auth_user) AS has_login
FROM (SELECT fio FROM employees EXCEPT SELECT fio FROM employment EXCEPT SELECT head_fio FROM departments)
