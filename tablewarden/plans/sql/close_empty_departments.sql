WITH staffed AS (SELECT * FROM departments SEMI JOIN employment USING (dept_name, dept_no))
SELECT dept_name, dept_no, head_fio,
       head_fio NOT IN (SELECT head_fio FROM staffed UNION SELECT fio FROM employment) AS head_removed
FROM departments ANTI JOIN staffed USING (dept_name, dept_no)
