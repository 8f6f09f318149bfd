-- The assignments in the departments that the chief's person heads.
SELECT e.*
FROM employment e
JOIN departments d USING (dept_name, dept_no)
WHERE d.head_fio IN (SELECT fio FROM auth_user WHERE login_name = 'hq_chief')
