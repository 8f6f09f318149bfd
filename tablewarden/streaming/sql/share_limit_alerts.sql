SELECT fio, total_share, share_limit, stored_share > share_limit AS was_over
FROM (SELECT fio, sum(weight * coalesce(share, 0))::DECIMAL(16, 2) AS total_share,
             coalesce(sum(share) FILTER (is_stored), 0) AS stored_share,
             (CASE WHEN fio IN (SELECT head_fio FROM departments) THEN 1.00 ELSE 1.50 END)::DECIMAL(8, 2) AS share_limit
      FROM {{signed_assignments}} s
      WHERE fio IS NOT NULL
      GROUP BY fio
      HAVING NOT bool_and(is_stored))
WHERE total_share > share_limit
