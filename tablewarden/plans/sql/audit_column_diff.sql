SELECT *
FROM (SELECT seq, unnest(['fio', 'dept_name', 'dept_no', 'share', 'position', 'descriptor']) AS column_name,
             unnest([o.fio, o.dept_name, o.dept_no::VARCHAR, o.share::VARCHAR, o.position, o.descriptor]) AS old_value,
             unnest([n.fio, n.dept_name, n.dept_no::VARCHAR, n.share::VARCHAR, n.position, n.descriptor]) AS new_value
      FROM (SELECT DISTINCT seq, old_row AS o, new_row AS n FROM employment_changes))
WHERE old_value IS DISTINCT FROM new_value
