SELECT *, n = n_all AS covers_all
FROM (SELECT dept_name, count(DISTINCT dept_no) AS n, (SELECT count(DISTINCT dept_no) FROM departments) AS n_all
      FROM departments
      GROUP BY dept_name)
