SELECT fio, dept_name, dept_no, share, position, descriptor,
       (count(*) FILTER (step <> 1) OVER key_order)::INTEGER AS version_no,
       seq AS from_seq, lead(seq) OVER key_order AS to_seq,
       changed_on AS valid_from, lead(changed_on) OVER key_order AS valid_to
FROM {{key_touches}} t
WINDOW key_order AS (PARTITION BY fio, dept_no, position ORDER BY seq NULLS FIRST, step)
QUALIFY step <> 1
