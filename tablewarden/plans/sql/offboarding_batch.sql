WITH named AS (
    SELECT fio, CASE WHEN fio IN (SELECT head_fio FROM departments) THEN 'refused' ELSE 'removed' END AS outcome
    FROM employees
    WHERE fio IN (SELECT fio FROM person_requests WHERE action = 'delete')
)
SELECT n.fio, outcome, count(e.fio) AS n_assignments, coalesce(sum(share), 0)::DECIMAL(16, 2) AS share_freed, login_name
FROM named n
LEFT JOIN employment e ON e.fio = n.fio AND outcome = 'removed'
LEFT JOIN auth_user a ON a.fio = n.fio AND outcome = 'removed'
GROUP BY ALL
