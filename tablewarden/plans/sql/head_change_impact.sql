WITH proposed AS (
    SELECT dept_name, dept_no, arg_max(head_fio, seq) AS new_head
    FROM department_feed WHERE head_fio IS NOT NULL GROUP BY ALL
)
SELECT *, new_head_share > 1.00 AS over_cap
FROM (SELECT d.dept_name, d.dept_no, head_fio AS old_head, new_head,
             (SELECT login_name FROM auth_user WHERE fio = head_fio) AS old_login,
             (SELECT login_name FROM auth_user WHERE fio = new_head) AS new_login,
             (SELECT count(*) FROM employment e
              WHERE e.dept_name = d.dept_name AND e.dept_no = d.dept_no) AS n_assignments,
             (SELECT coalesce(sum(share), 0)::DECIMAL(16, 2) FROM employment WHERE fio = new_head) AS new_head_share
      FROM departments d JOIN proposed USING (dept_name, dept_no)
      WHERE head_fio <> new_head)
