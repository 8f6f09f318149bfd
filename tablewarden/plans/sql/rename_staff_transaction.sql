WITH loads AS (
    SELECT fio, count(*) AS n, sum(share) AS total, bool_or(share <= 0 OR share > 1) AS bad FROM employment GROUP BY fio
), names AS (
    SELECT fio FROM employees UNION SELECT fio FROM employment
    UNION SELECT fio FROM auth_user UNION SELECT head_fio FROM departments
), screened AS (
    SELECT seq, fio, new_fio, n, total,
           CASE WHEN fio IS NULL OR fio NOT IN (SELECT fio FROM employees)
                     OR new_fio IS NULL OR new_fio IN (SELECT fio FROM names) THEN 'invalid'
                WHEN fio IN (SELECT head_fio FROM departments) THEN 'in_use'
                WHEN total > 1.50 OR bad THEN 'refused' END AS reason
    FROM person_requests LEFT JOIN loads USING (fio)
    WHERE action = 'rename'
), judged AS (
    SELECT *, reason IS NULL AND seq = min(seq) OVER (PARTITION BY reason, fio)
                             AND seq = min(seq) OVER (PARTITION BY reason, new_fio) AS renamed
    FROM screened
)
SELECT seq, fio, new_fio, CASE WHEN renamed THEN 'renamed' ELSE coalesce(reason, 'superseded') END AS outcome,
       CASE WHEN renamed THEN coalesce(n, 0) END AS n_assignments,
       CASE WHEN renamed THEN coalesce(total, 0) END::DECIMAL(16, 2) AS total_share,
       CASE WHEN renamed THEN (SELECT count(*) FROM auth_user a WHERE a.fio = judged.fio) END AS n_logins
FROM judged
