SELECT DISTINCT seq, txn_id, changed_on, received_on, username, action,
       old_row.fio AS old_fio, old_row.dept_name AS old_dept_name, old_row.dept_no AS old_dept_no,
       old_row.share AS old_share, old_row.position AS old_position, old_row.descriptor AS old_descriptor,
       new_row.fio AS new_fio, new_row.dept_name AS new_dept_name, new_row.dept_no AS new_dept_no,
       new_row.share AS new_share, new_row.position AS new_position, new_row.descriptor AS new_descriptor
FROM employment_changes
