WITH series AS (
    SELECT 'Emp_' || i AS fio, 'Quorvel Works' AS dept_name, (1 + i % 2)::INTEGER AS dept_no,
           1::DECIMAL(6, 2) AS share, ['Technician', 'Dispatcher', 'Storekeeper'][1 + i % 3] AS position,
           'AutoGen' AS descriptor
    FROM range(1, 200001) numbers(i)
    WHERE (SELECT count(*) FROM departments WHERE dept_name = 'Quorvel Works' AND dept_no IN (1, 2)) = 2
)
SELECT * FROM employment
UNION ALL
SELECT * FROM series ANTI JOIN employment USING (fio, dept_no, position)
