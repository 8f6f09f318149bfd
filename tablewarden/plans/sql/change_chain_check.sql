WITH touches AS (
    SELECT *, coalesce(lag(step) OVER key_order, 1) <> 1 AS is_present,
           lag(dept_name) OVER key_order IS DISTINCT FROM dept_name
           OR lag(share) OVER key_order IS DISTINCT FROM share
           OR lag(descriptor) OVER key_order IS DISTINCT FROM descriptor AS differs
    FROM {{key_touches}} t
    WINDOW key_order AS (PARTITION BY fio, dept_no, position ORDER BY seq NULLS FIRST, step)
)
SELECT seq, txn_id,
       CASE WHEN bool_or(step = 1 AND NOT is_present) THEN 'missing_row'
            WHEN bool_or(step = 1 AND differs) THEN 'stale_image'
            WHEN bool_or(step = 2 AND is_present) THEN 'key_taken' END AS finding
FROM touches
GROUP BY seq, txn_id
HAVING finding IS NOT NULL
