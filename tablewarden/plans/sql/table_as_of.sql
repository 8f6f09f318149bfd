SELECT fio, dept_name, dept_no, share, position, descriptor
FROM {{key_touches}} t
WHERE step = 0 OR changed_on <= TIMESTAMPTZ '2025-02-15 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY fio, dept_no, position ORDER BY seq DESC NULLS LAST, step DESC) = 1
    AND step <> 1
