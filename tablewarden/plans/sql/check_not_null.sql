SELECT 'department_feed' AS table_name, seq, column_name
FROM (UNPIVOT (SELECT seq, COLUMNS(* EXCLUDE (seq)) IS NULL FROM department_feed)
      ON COLUMNS(* EXCLUDE (seq)) INTO NAME column_name VALUE is_missing)
WHERE is_missing
UNION ALL
SELECT 'employment_feed', seq, column_name
FROM (UNPIVOT (SELECT seq, COLUMNS(* EXCLUDE (seq)) IS NULL FROM employment_feed)
      ON COLUMNS(* EXCLUDE (seq)) INTO NAME column_name VALUE is_missing)
WHERE is_missing
