SELECT dept_name FROM {{department_coverage}} c WHERE covers_all
EXCEPT
SELECT dept_name FROM employment WHERE position = 'Inspector'
