SELECT 'assignment_person' AS rule_name, seq FROM employment_feed ANTI JOIN employees USING (fio)
WHERE fio IS NOT NULL
UNION ALL
SELECT 'assignment_department', seq FROM {{typed_uploads}} u ANTI JOIN departments USING (dept_name, dept_no)
WHERE dept_name IS NOT NULL AND dept_no IS NOT NULL
UNION ALL
SELECT 'department_head', seq FROM department_feed ANTI JOIN employees ON fio = head_fio
WHERE head_fio IS NOT NULL
