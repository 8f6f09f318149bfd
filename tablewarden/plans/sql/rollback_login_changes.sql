WITH undone AS (SELECT * FROM {{undo_login_changes}} u WHERE NOT has_conflict)
SELECT * FROM {{latest_assignments}} l ANTI JOIN undone USING (fio, dept_no, position)
UNION ALL
SELECT fio, dept_name, dept_no, share, position, descriptor FROM undone WHERE undo_action = 'restore'
