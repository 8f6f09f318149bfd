SELECT fio, dept_name, dept_no, share, position, head_fio, login_name
FROM employment
JOIN departments USING (dept_name, dept_no)
JOIN auth_user USING (fio)
