WITH reached AS (SELECT * FROM {{chief_assignments}} a WHERE position = 'Technician'),
held AS (
    SELECT DISTINCT privilege, unnest(CASE column_name WHEN '*' THEN ['position', 'descriptor'] ELSE [column_name] END) AS name
    FROM {{named_privileges}} p
    WHERE login_name = 'hq_chief' AND object_name = 'v_employment_head_edit' AND privilege IN ('select', 'update')
)
SELECT fio, dept_name, dept_no, share, 'Senior technician' AS position, r.descriptor || ' (promoted)' AS descriptor,
       'hq_chief' AS username,
       concat('(', fio, ',', dept_no, ',Technician) descriptor: ''', r.descriptor, ''' -> ''', r.descriptor,
              ' (promoted)''; position: ''Technician'' -> ''Senior technician''') AS change
FROM reached r
WHERE (SELECT count(*) FROM held WHERE name IN ('position', 'descriptor')) = 4
  AND NOT EXISTS (SELECT 1 FROM reached JOIN employment e USING (fio, dept_no) WHERE e.position = 'Senior technician')
