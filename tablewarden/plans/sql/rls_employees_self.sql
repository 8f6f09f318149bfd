SELECT login_name, fio
FROM employees
JOIN {{staff_logins}} l ON l.person = fio
