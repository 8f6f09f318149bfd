WITH requests AS (
    SELECT DISTINCT seq, statement_id, session_login, new_row.* FROM write_requests WHERE action = 'insert'
), judged AS (
    SELECT statement_id, seq,
           CASE WHEN (d.head_fio = a.fio) IS NOT TRUE THEN 'foreign_department'
                WHEN coalesce(total, 0) + sum(coalesce(r.share, 0)) OVER (PARTITION BY statement_id, r.fio ORDER BY seq)
                     > CASE WHEN r.fio IN (SELECT head_fio FROM departments) THEN 1.00 ELSE 1.50 END THEN 'over_cap'
                WHEN r.fio IS NULL OR r.position IS NULL OR r.descriptor IS NULL
                  OR (r.share > 0 AND r.share <= 1) IS NOT TRUE THEN 'invalid'
                WHEN e.fio IS NOT NULL
                  OR seq > min(seq) OVER (PARTITION BY statement_id, r.fio, r.dept_no, r.position) THEN 'duplicate'
                WHEN r.fio NOT IN (SELECT fio FROM employees) THEN 'unknown_person' END AS problem
    FROM requests r
    LEFT JOIN auth_user a ON a.login_name = session_login
    LEFT JOIN departments d ON d.dept_name = r.dept_name AND d.dept_no = r.dept_no
    LEFT JOIN employment e ON e.fio = r.fio AND e.dept_no = r.dept_no AND e.position = r.position
    LEFT JOIN (SELECT fio, sum(share) AS total FROM employment GROUP BY fio) t ON t.fio = r.fio
)
SELECT statement_id, count(*) AS n_rows, min(seq) FILTER (problem IS NOT NULL) AS failed_seq,
       arg_min(problem, seq) FILTER (problem IS NOT NULL) AS fault
FROM judged
GROUP BY statement_id
