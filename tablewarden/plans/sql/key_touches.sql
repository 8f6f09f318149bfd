-- Stored rows (step 0, without a seq), then each change's removal (step 1) and storing (step 2) of a key.
WITH changes AS (SELECT DISTINCT * FROM employment_changes)
SELECT *
FROM (SELECT seq, 1 AS step, txn_id, changed_on, username, old_row.* FROM changes
      UNION ALL SELECT seq, 2, txn_id, changed_on, username, new_row.* FROM changes
      UNION ALL SELECT NULL, 0, NULL, NULL, NULL, * FROM employment)
WHERE fio IS NOT NULL AND dept_no IS NOT NULL AND position IS NOT NULL
