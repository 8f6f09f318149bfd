WITH touches AS {{key_touches}},
firsts AS (
    SELECT * FROM touches
    WHERE username = 'svc_sync'
    QUALIFY row_number() OVER (PARTITION BY fio, dept_no, position ORDER BY seq, step) = 1
)
SELECT fio, dept_no, position, seq AS first_seq, CASE step WHEN 1 THEN 'restore' ELSE 'remove' END AS undo_action,
       CASE step WHEN 1 THEN dept_name END AS dept_name, CASE step WHEN 1 THEN share END AS share,
       CASE step WHEN 1 THEN descriptor END AS descriptor,
       EXISTS (SELECT 1 FROM touches t
               WHERE t.fio = f.fio AND t.dept_no = f.dept_no AND t.position = f.position
                 AND t.seq > f.seq AND t.username <> 'svc_sync') AS has_conflict
FROM firsts f
