WITH changes AS (SELECT DISTINCT * FROM employment_changes),
seen AS (
    SELECT login_name, i.*
    FROM (SELECT seq, 'insert' AS side, new_row.* FROM changes UNION ALL SELECT seq, 'delete', old_row.* FROM changes) i
    JOIN {{rls_departments_head}} d USING (dept_name, dept_no)
)
SELECT login_name, seq, CASE count(*) OVER change WHEN 2 THEN 'update' ELSE side END AS seen_as,
       fio, dept_name, dept_no, share, position, descriptor
FROM seen
WINDOW change AS (PARTITION BY login_name, seq)
QUALIFY side = max(side) OVER change
