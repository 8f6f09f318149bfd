SELECT DISTINCT seq,
       NOT (old_key.fio = new_row.fio AND old_key.dept_no = new_row.dept_no
            AND old_key.position = new_row.position) AS key_changed
FROM write_requests
WHERE action = 'update' AND key_changed IS NOT NULL
