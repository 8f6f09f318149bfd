WITH logins AS (
    SELECT login_name FROM auth_user UNION SELECT login_name FROM role_members
), seen AS (
    SELECT login_name, 'person' AS kind
    FROM (SELECT * FROM {{rls_employees_head}} h UNION SELECT * FROM {{rls_employees_self}} s)
    UNION ALL SELECT login_name, 'department' FROM {{visible_departments}} d
    UNION ALL SELECT login_name, 'assignment' FROM {{visible_assignments}} a
    UNION ALL SELECT login_name, 'role' FROM role_members WHERE role_name IN ('role_head', 'role_employee')
), counts AS (
    SELECT login_name,
           count(*) FILTER (kind = 'person') AS n_employees,
           count(*) FILTER (kind = 'department') AS n_departments,
           count(*) FILTER (kind = 'assignment') AS n_assignments
    FROM seen
    GROUP BY login_name
)
SELECT * FROM logins LEFT JOIN counts USING (login_name) WHERE login_name <> 'hr_owner'
UNION ALL
SELECT 'hr_owner', (SELECT count(*) FROM employees), (SELECT count(*) FROM departments),
       (SELECT count(*) FROM employment)
