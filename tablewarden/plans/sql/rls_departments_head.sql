SELECT login_name, d.*
FROM departments d
JOIN {{head_logins}} l ON l.person = d.head_fio
