WITH names AS (SELECT 'Temp_' || i AS fio FROM range(1, 20001) numbers(i)),
people AS (SELECT fio FROM employees UNION SELECT fio FROM names),
jobs AS (
    SELECT fio, descriptor FROM employment
    UNION ALL
    SELECT fio, 'Contractor' FROM names
    WHERE fio NOT IN (SELECT fio FROM employment WHERE dept_no = 1 AND position = 'Technician')
),
purged AS (SELECT fio FROM people WHERE starts_with(fio, 'Temp') AND fio <> 'Temp'),
sizes(step, n_before, n_after) AS (
    SELECT 1, (SELECT count(*) FROM employees), count(*) FROM people
    UNION ALL SELECT 2, (SELECT count(*) FROM employment), count(*) FROM jobs
    UNION ALL SELECT 3, count(*), count(*) FILTER (descriptor <> 'Contractor') FROM jobs
    UNION ALL SELECT 4, count(*), count(*) FILTER (fio NOT IN (SELECT fio FROM purged)) FROM people
    UNION ALL SELECT 5, count(*), count(*) FILTER (fio NOT IN (SELECT fio FROM purged)) FROM auth_user
),
in_use AS (SELECT fio FROM jobs WHERE descriptor <> 'Contractor' UNION SELECT head_fio FROM departments)
SELECT step, abs(n_after - n_before) AS rows_affected, n_after AS rows_after,
       EXISTS (SELECT 1 FROM departments WHERE dept_name = 'Quorvel Works' AND dept_no = 1)
       AND NOT EXISTS (SELECT 1 FROM purged JOIN in_use USING (fio)) AS committed
FROM sizes
