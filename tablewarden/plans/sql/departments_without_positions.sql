SELECT DISTINCT dept_no
FROM (SELECT dept_name, dept_no FROM departments
      EXCEPT
      SELECT dept_name, dept_no FROM employment WHERE position IN ('Technician', 'Dispatcher'))
