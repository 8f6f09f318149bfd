WITH requests(request, object_name, privilege, used) AS (
    VALUES ('v_employees_self', 'v_employees_self', 'select', ['fio']),
           ('v_employment_self', 'v_employment_self', 'select',
            ['fio', 'dept_name', 'dept_no', 'share', 'position', 'descriptor']),
           ('v_departments_for_employee', 'v_departments_for_employee', 'select', ['dept_name', 'dept_no', 'head_fio']),
           ('v_departments_for_head', 'v_departments_for_head', 'select',
            ['dept_name', 'dept_no', 'head_fio', 'positions_total', 'wage_fund', 'positions_occupied']),
           ('v_employment_head_edit', 'v_employment_head_edit', 'select',
            ['fio', 'dept_name', 'dept_no', 'share', 'position', 'descriptor']),
           ('v_employees_for_head', 'v_employees_for_head', 'select', ['fio']),
           ('report', 'employment', 'select', ['position', 'share']),
           ('update', 'employment', 'update', ['descriptor'])
), headed AS (
    SELECT login_name, e.fio
    FROM employment e JOIN departments d USING (dept_name, dept_no) JOIN auth_user a ON a.fio = d.head_fio
), reached AS (
    SELECT login_name, 'v_employees_self' AS request FROM auth_user JOIN employees USING (fio)
    UNION ALL SELECT login_name, 'v_employment_self' FROM auth_user JOIN employment USING (fio)
    UNION ALL SELECT login_name, 'v_departments_for_employee'
              FROM (SELECT DISTINCT login_name, dept_name, dept_no FROM auth_user JOIN employment USING (fio))
              JOIN departments USING (dept_name, dept_no)
    UNION ALL SELECT login_name, 'v_departments_for_head' FROM auth_user JOIN departments ON fio = head_fio
    UNION ALL SELECT login_name, 'v_employment_head_edit' FROM headed
    UNION ALL SELECT login_name, 'v_employees_for_head' FROM (SELECT DISTINCT * FROM headed)
    UNION ALL SELECT login_name, 'report' FROM {{visible_assignments}} v
    UNION ALL SELECT login_name, 'update' FROM {{rls_employment_head}} h
), held AS (
    SELECT login_name, object_name, privilege, list(column_name) AS granted FROM {{effective_privileges}} p GROUP BY ALL
)
SELECT login_name, request,
       CASE WHEN list_contains(granted, '*') OR list_has_all(granted, used) THEN coalesce(n, 0) END AS n_rows
FROM (SELECT * FROM (SELECT DISTINCT login_name FROM role_members), requests)
LEFT JOIN held USING (login_name, object_name, privilege)
LEFT JOIN (SELECT login_name, request, count(*) AS n FROM reached GROUP BY ALL) USING (login_name, request)
