WITH checked AS (
    SELECT *, coalesce(fio IS NOT NULL AND dept_name IS NOT NULL AND dept_no IS NOT NULL AND position IS NOT NULL
                       AND descriptor IS NOT NULL AND share > 0 AND share <= 1, false) AS sound
    FROM {{typed_uploads}} u
), faults AS (
    SELECT batch_id,
           CASE WHEN NOT sound THEN 'invalid'
                WHEN e.fio IS NOT NULL
                  OR seq > min(seq) OVER (PARTITION BY batch_id, sound, c.fio, c.dept_no, c.position) THEN 'duplicate'
                WHEN p.fio IS NULL OR d.head_fio IS NULL THEN 'orphan' END AS fault
    FROM checked c
    LEFT JOIN employment e ON e.fio = c.fio AND e.dept_no = c.dept_no AND e.position = c.position
    LEFT JOIN employees p ON p.fio = c.fio
    LEFT JOIN departments d ON d.dept_name = c.dept_name AND d.dept_no = c.dept_no
)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (fault = 'invalid') AS n_invalid,
       count(*) FILTER (fault = 'duplicate') AS n_duplicate, count(*) FILTER (fault = 'orphan') AS n_orphan,
       count(fault) = 0 AS accepted
FROM faults
GROUP BY batch_id
