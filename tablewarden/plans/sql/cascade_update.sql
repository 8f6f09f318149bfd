WITH renames AS (
    SELECT fio, new_fio
    FROM person_requests
    WHERE action = 'rename' AND fio IN (SELECT fio FROM {{unassigned_people}} u)
      AND new_fio IS NOT NULL AND new_fio NOT IN (SELECT fio FROM employees)
    QUALIFY seq = min(seq) OVER (PARTITION BY fio) AND seq = min(seq) OVER (PARTITION BY new_fio)
)
SELECT coalesce(new_fio, e.fio) AS fio, r.fio AS former_fio, login_name
FROM employees e
LEFT JOIN renames r ON r.fio = e.fio
LEFT JOIN auth_user a ON a.fio = e.fio
