SELECT DISTINCT login_name, dept_name, dept_no, head_fio
FROM {{rls_employment_employee}} e
JOIN departments USING (dept_name, dept_no)
