WITH reached AS (SELECT * FROM {{reaching_requests}} r WHERE action = 'delete'),
removed AS (
    SELECT old_key.* FROM reached
    WHERE statement_id NOT IN (SELECT statement_id FROM reached WHERE session_person IS DISTINCT FROM old_head)
)
SELECT * FROM employment ANTI JOIN removed USING (fio, dept_no, position)
