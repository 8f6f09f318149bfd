-- The assignments after all changes.
SELECT fio, dept_name, dept_no, share, position, descriptor
FROM {{key_touches}} t
QUALIFY row_number() OVER (PARTITION BY fio, dept_no, position ORDER BY seq DESC NULLS LAST, step DESC) = 1
    AND step <> 1
