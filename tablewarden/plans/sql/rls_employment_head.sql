SELECT login_name, e.*
FROM employment e
JOIN {{rls_departments_head}} d USING (dept_name, dept_no)
