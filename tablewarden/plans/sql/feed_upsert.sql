WITH latest AS (
    SELECT * EXCLUDE (seq) FROM {{valid_uploads}} u QUALIFY seq = max(seq) OVER (PARTITION BY fio, dept_no, position)
)
SELECT l.*, CASE WHEN e.share IS NULL THEN 'inserted'
                 WHEN e.dept_name = l.dept_name AND e.share = l.share AND e.descriptor = l.descriptor THEN 'same'
                 ELSE 'updated' END AS outcome
FROM latest l LEFT JOIN employment e USING (fio, dept_no, position)
UNION ALL
SELECT *, 'untouched' FROM employment ANTI JOIN latest USING (fio, dept_no, position)
