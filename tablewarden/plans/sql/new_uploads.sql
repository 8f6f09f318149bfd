-- For each key that is not stored, the first valid upload.
SELECT * EXCLUDE (seq), seq AS source_seq
FROM {{valid_uploads}} u ANTI JOIN employment USING (fio, dept_no, position)
QUALIFY seq = min(seq) OVER (PARTITION BY fio, dept_no, position)
