SELECT username, to_timestamp(floor(epoch_us(changed_on) / 600000000) * 600) AS window_start,
       count(DISTINCT seq) AS n_changes, count(DISTINCT seq) FILTER (action = 'delete') AS n_deletes
FROM employment_changes
GROUP BY ALL
HAVING n_changes >= 5
