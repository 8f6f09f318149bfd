SELECT position, count(*) AS n, sum(share)::DECIMAL(16, 2) AS total_share
FROM {{visible_assignments}} v
WHERE login_name = 'hq_chief'
GROUP BY position
ORDER BY n DESC, position
