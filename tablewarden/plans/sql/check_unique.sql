WITH pooled AS (SELECT * FROM department_feed UNION ALL SELECT NULL, * FROM departments)
SELECT key_name, key_text, dept_no, count(*) AS n_rows, count(*) - count(seq) AS n_stored, min(seq) AS first_seq
FROM (SELECT 'primary' AS key_name, dept_name AS key_text, dept_no, seq FROM pooled
      UNION ALL
      SELECT 'alternate', head_fio, dept_no, seq FROM pooled)
WHERE key_text IS NOT NULL AND dept_no IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
