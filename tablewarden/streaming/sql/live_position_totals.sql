SELECT position, sum(weight)::BIGINT AS n, sum(weight * coalesce(share, 0))::DECIMAL(16, 2) AS total_share
FROM {{signed_assignments}} s
WHERE position IS NOT NULL
GROUP BY position
HAVING n <> 0 OR total_share <> 0
