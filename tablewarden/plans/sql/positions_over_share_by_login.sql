SELECT login_name, position AS job_position, sum(share)::DECIMAL(16, 2) AS total_share
FROM {{visible_assignments}} v
GROUP BY ALL
HAVING total_share > 1.00
