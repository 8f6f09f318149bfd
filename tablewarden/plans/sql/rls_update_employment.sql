WITH reached AS (
    SELECT login_name, fio, dept_no, position FROM {{rls_employment_head}} h WHERE position = 'Technician'
), judged AS (
    SELECT e.*,
           CASE WHEN login_name IS NULL THEN 'untouched'
                WHEN login_name IN (SELECT login_name FROM reached JOIN employment o USING (fio, dept_no)
                                    WHERE o.position = 'Dispatcher') THEN 'rolled_back'
                ELSE 'updated' END AS outcome,
           login_name
    FROM employment e LEFT JOIN reached USING (fio, dept_no, position)
)
SELECT * FROM judged WHERE outcome <> 'updated'
UNION ALL
SELECT * REPLACE ('Dispatcher' AS position, 'Regraded' AS descriptor) FROM judged WHERE outcome = 'updated'
