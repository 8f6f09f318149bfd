SELECT login_name, e.*
FROM employment e
JOIN {{staff_logins}} l ON l.person = e.fio
