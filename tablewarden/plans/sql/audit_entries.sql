-- One audit entry per change.
WITH bodies AS (
    SELECT seq, string_agg(concat(column_name, ': ''', old_value, ''' -> ''', new_value, ''''), '; '
                           ORDER BY column_name) AS body
    FROM {{audit_column_diff}} d
    GROUP BY seq
)
SELECT seq, username, lower(action) AS action,
       concat('(', k.fio, ',', k.dept_no, ',', k.position, ') ', body) AS change, changed_on
FROM (SELECT DISTINCT seq, username, action, changed_on, CASE action WHEN 'insert' THEN new_row ELSE old_row END AS k
      FROM employment_changes)
LEFT JOIN bodies USING (seq)
