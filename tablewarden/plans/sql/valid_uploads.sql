-- The uploaded assignments that could be stored.
SELECT seq, fio, dept_name, dept_no, share, position, descriptor
FROM {{typed_uploads}} u
JOIN employees USING (fio)
JOIN departments USING (dept_name, dept_no)
WHERE share > 0 AND share <= 1 AND position IS NOT NULL AND descriptor IS NOT NULL
