SELECT DISTINCT login_name, dept_no
FROM (SELECT login_name, dept_name, dept_no FROM {{visible_departments}} d
      EXCEPT
      SELECT login_name, dept_name, dept_no FROM {{visible_assignments}} a
      WHERE position IN ('Technician', 'Dispatcher'))
