WITH requests AS (SELECT DISTINCT * FROM write_requests WHERE new_row.fio IS NOT NULL),
updates AS (
    SELECT r.*, e.share AS old_share
    FROM requests r
    JOIN employment e ON e.fio = old_key.fio AND e.dept_name = old_key.dept_name AND e.dept_no = old_key.dept_no
                     AND e.position = old_key.position
    WHERE action = 'update' AND list_has_any(set_columns, ['fio', 'share'])
    QUALIFY seq = min(seq) OVER (PARTITION BY statement_id, old_key)
), moves AS (
    SELECT seq, statement_id, 0 AS step, old_key.fio AS fio, -old_share AS delta FROM updates
    UNION ALL SELECT seq, statement_id, 1, new_row.fio, coalesce(new_row.share, 0) FROM updates
    UNION ALL SELECT seq, statement_id, 1, new_row.fio, coalesce(new_row.share, 0) FROM requests WHERE action = 'insert'
), totals AS (
    SELECT seq, statement_id, fio, step,
           (coalesce(total, 0) + sum(delta) OVER (PARTITION BY statement_id, fio ORDER BY seq, step))::DECIMAL(16, 2)
               AS total_share,
           (CASE WHEN fio IN (SELECT head_fio FROM departments) THEN 1.00 ELSE 1.50 END)::DECIMAL(8, 2) AS share_limit
    FROM moves LEFT JOIN (SELECT fio, sum(share) AS total FROM employment GROUP BY fio) USING (fio)
)
SELECT * EXCLUDE (step) FROM totals WHERE step = 1 AND total_share > share_limit
