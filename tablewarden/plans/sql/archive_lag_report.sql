SELECT timezone('UTC', changed_on)::DATE AS change_date, count(DISTINCT seq) AS n_changes,
       count(DISTINCT seq) FILTER (delay > 30000000) AS n_late, max(delay) AS max_lag_micros,
       count(*) - count(DISTINCT seq) AS n_redelivered
FROM (SELECT *, epoch_us(received_on) - epoch_us(changed_on) AS delay FROM employment_changes)
GROUP BY ALL
