SELECT DISTINCT seq, username, changed_on,
       CASE WHEN a.fio IS NULL THEN 'unknown_user'
            WHEN old_row IS NOT NULL AND o.head_fio IS DISTINCT FROM a.fio THEN 'foreign_department'
            WHEN new_row IS NOT NULL AND n.head_fio IS DISTINCT FROM a.fio THEN 'foreign_department'
            WHEN action <> 'update' THEN 'not_an_update'
            WHEN old_row.fio IS DISTINCT FROM new_row.fio OR old_row.dept_name IS DISTINCT FROM new_row.dept_name
              OR old_row.dept_no IS DISTINCT FROM new_row.dept_no OR old_row.share IS DISTINCT FROM new_row.share
            THEN 'protected_column' END AS finding
FROM employment_changes
LEFT JOIN auth_user a ON a.login_name = username
LEFT JOIN departments o ON o.dept_name = old_row.dept_name AND o.dept_no = old_row.dept_no
LEFT JOIN departments n ON n.dept_name = new_row.dept_name AND n.dept_no = new_row.dept_no
WHERE username <> 'hr_owner' AND finding IS NOT NULL
