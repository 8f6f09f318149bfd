WITH reached AS (
    SELECT * FROM {{reaching_requests}} r
    WHERE action = 'update'
    QUALIFY seq = min(seq) OVER (PARTITION BY statement_id, old_key)
), judged AS (
    SELECT statement_id,
           CASE WHEN (d.head_fio = session_person) IS NOT TRUE THEN 'foreign'
                WHEN new_row.position IS NULL OR new_row.descriptor IS NULL OR e.position <> old_key.position
                  OR seq > min(seq) OVER (PARTITION BY statement_id, old_key.fio, old_key.dept_no, new_row.position)
                THEN 'broken' ELSE 'sound' END AS verdict
    FROM reached
    LEFT JOIN departments d ON d.dept_name = new_row.dept_name AND d.dept_no = new_row.dept_no
    LEFT JOIN employment e ON e.fio = old_key.fio AND e.dept_no = old_key.dept_no AND e.position = new_row.position
)
SELECT statement_id, count(verdict) AS n_reached, count(*) FILTER (verdict = 'foreign') AS n_foreign,
       count(*) FILTER (verdict = 'broken') AS n_broken, n_foreign = 0 AND n_broken = 0 AS accepted
FROM (SELECT DISTINCT statement_id FROM write_requests WHERE action = 'update') LEFT JOIN judged USING (statement_id)
GROUP BY statement_id
