SELECT fio, dept_no, position,
       CASE WHEN o.fio IS NULL THEN 'insert' WHEN n.fio IS NULL THEN 'delete' ELSE 'update' END AS net_action,
       o.dept_name AS old_dept_name, o.share AS old_share, o.descriptor AS old_descriptor,
       n.dept_name AS new_dept_name, n.share AS new_share, n.descriptor AS new_descriptor
FROM employment o FULL JOIN {{latest_assignments}} n USING (fio, dept_no, position)
WHERE o.fio IS NULL OR o.dept_name IS DISTINCT FROM n.dept_name OR o.share IS DISTINCT FROM n.share
   OR o.descriptor IS DISTINCT FROM n.descriptor
