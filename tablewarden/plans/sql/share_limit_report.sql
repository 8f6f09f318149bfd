SELECT *
FROM (SELECT fio, sum(share)::DECIMAL(16, 2) AS total_share,
             (CASE WHEN fio IN (SELECT head_fio FROM departments) THEN 1.00 ELSE 1.50 END)::DECIMAL(8, 2) AS share_limit
      FROM employment
      GROUP BY fio)
WHERE total_share > share_limit
