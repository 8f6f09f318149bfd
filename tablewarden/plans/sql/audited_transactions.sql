WITH heads AS (SELECT DISTINCT head_fio AS fio, 1.00 AS cap FROM departments),
first_after AS (
    SELECT * REPLACE (CASE WHEN touched THEN share * 2 ELSE share END AS share)
    FROM (SELECT *, sum(share) OVER (PARTITION BY fio) <= 0.50 AS touched FROM employment WHERE descriptor <> 'Seasonal')
), first_judged AS (
    SELECT a.*, CASE WHEN sum(share) OVER (PARTITION BY fio) > coalesce(cap, 1.50) THEN 'over_cap'
                     WHEN share <= 0 OR share > 1 THEN 'constraint' END AS violation
    FROM first_after a LEFT JOIN heads USING (fio)
), first_ok AS (SELECT count(violation) = 0 AS ok FROM first_judged WHERE touched),
second_before AS (
    SELECT * EXCLUDE (touched) FROM first_after WHERE (SELECT ok FROM first_ok)
    UNION ALL SELECT * FROM employment WHERE NOT (SELECT ok FROM first_ok)
), second_after AS (
    SELECT * REPLACE (CASE WHEN position = 'Dispatcher' THEN share + 0.25 ELSE share END AS share),
           position = 'Dispatcher' AS touched
    FROM second_before WHERE descriptor <> 'On leave'
), second_judged AS (
    SELECT a.*, CASE WHEN sum(share) OVER (PARTITION BY fio) > coalesce(cap, 1.50) THEN 'over_cap'
                     WHEN share <= 0 OR share > 1 THEN 'constraint' END AS violation
    FROM second_after a LEFT JOIN heads USING (fio)
), second_ok AS (SELECT count(violation) = 0 AS ok FROM second_judged WHERE touched),
third_judged AS (
    SELECT head_fio, dept_name, dept_no, 0.50, 'Unit lead', 'Acting',
           CASE WHEN count(*) OVER (PARTITION BY head_fio) > 2 THEN 'over_cap'
                WHEN count(*) OVER (PARTITION BY head_fio, dept_no) > 1
                     OR head_fio NOT IN (SELECT fio FROM employees) THEN 'constraint' END
    FROM departments
    WHERE head_fio NOT IN (SELECT fio FROM second_before WHERE descriptor <> 'On leave' OR NOT (SELECT ok FROM second_ok))
), touched_rows AS (
    SELECT 1 AS txn_no, 'update' AS action, * EXCLUDE (touched) FROM first_judged WHERE touched
    UNION ALL SELECT 1, 'delete', *, NULL FROM employment WHERE descriptor = 'Seasonal'
    UNION ALL SELECT 2, 'update', * EXCLUDE (touched) FROM second_judged WHERE touched
    UNION ALL SELECT 2, 'delete', *, NULL FROM second_before WHERE descriptor = 'On leave'
    UNION ALL SELECT 3, 'insert', * FROM third_judged
)
SELECT * REPLACE (share::DECIMAL(8, 2) AS share), count(violation) OVER (PARTITION BY txn_no) = 0 AS committed
FROM touched_rows
