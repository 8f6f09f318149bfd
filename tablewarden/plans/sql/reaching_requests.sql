-- The view requests whose target is stored and lies in a department that their current login heads.
SELECT DISTINCT w.*, s.fio AS session_person, d.head_fio AS old_head
FROM write_requests w
JOIN employment e ON e.fio = old_key.fio AND e.dept_name = old_key.dept_name AND e.dept_no = old_key.dept_no
                 AND e.position = old_key.position
JOIN departments d ON d.dept_name = e.dept_name AND d.dept_no = e.dept_no
JOIN auth_user c ON c.login_name = current_login AND c.fio = d.head_fio
LEFT JOIN auth_user s ON s.login_name = session_login
