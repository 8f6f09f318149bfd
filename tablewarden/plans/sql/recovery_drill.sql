WITH live AS {{latest_assignments}},
reviewed AS (
    SELECT * REPLACE (CASE position WHEN 'Technician' THEN 'Reviewed' ELSE descriptor END AS descriptor) FROM live
)
SELECT 0 AS restore_point, * FROM live
UNION ALL SELECT 1, * FROM reviewed
UNION ALL SELECT 2, * FROM reviewed WHERE dept_no <> 1
