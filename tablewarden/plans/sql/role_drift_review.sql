WITH logins AS (
    SELECT login_name, fio,
           login_name IN (SELECT login_name FROM role_members WHERE role_name = 'role_head') AS head,
           login_name IN (SELECT login_name FROM role_members WHERE role_name = 'role_employee') AS staff
    FROM (SELECT DISTINCT login_name FROM role_members) FULL JOIN auth_user USING (login_name)
)
SELECT login_name, 'no_person' AS finding, fio FROM logins WHERE (head OR staff) AND fio IS NULL
UNION ALL SELECT login_name, 'no_role', fio FROM logins WHERE NOT head AND NOT staff AND fio IS NOT NULL
UNION ALL SELECT login_name, 'both_roles', fio FROM logins WHERE head AND staff
UNION ALL SELECT login_name, 'stale_head_role', fio FROM logins
          WHERE head AND fio IS NOT NULL AND fio NOT IN (SELECT head_fio FROM departments)
UNION ALL SELECT login_name, 'missing_head_role', fio FROM logins
          WHERE NOT head AND fio IN (SELECT head_fio FROM departments)
UNION ALL SELECT login_name, 'stale_employee_role', fio FROM logins
          WHERE staff AND fio IS NOT NULL AND fio NOT IN (SELECT fio FROM employment)
