SELECT 1 AS call_no, job_position AS item, total_share FROM {{positions_over_share}} p WHERE total_share > 2.495
UNION ALL SELECT 3, dept_no::VARCHAR, NULL FROM {{departments_without_positions}} d
UNION ALL SELECT DISTINCT 4, dept_no::VARCHAR, NULL FROM departments
UNION ALL SELECT DISTINCT 5, dept_no::VARCHAR, NULL FROM departments
UNION ALL SELECT 6, dept_name, NULL FROM {{holdings_covering_all_without_position}} h
UNION ALL SELECT 7, dept_name, NULL FROM {{department_coverage}} c WHERE covers_all
