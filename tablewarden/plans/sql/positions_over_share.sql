SELECT position AS job_position, sum(share)::DECIMAL(16, 2) AS total_share
FROM employment
GROUP BY position
HAVING total_share > 1.00
