SELECT username, timezone('Europe/Amsterdam', changed_on)::DATE AS change_date, count(*) AS n_changes,
       count(*) FILTER (action = 'insert') AS n_inserts, count(*) FILTER (action = 'update') AS n_updates,
       count(*) FILTER (action = 'delete') AS n_deletes, min(changed_on) AS first_on, max(changed_on) AS last_on
FROM (SELECT id, username, action, changed_on FROM audit_log
      UNION ALL
      SELECT DISTINCT seq, username, action, changed_on FROM employment_changes)
GROUP BY ALL
