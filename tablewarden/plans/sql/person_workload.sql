SELECT *, (CASE WHEN is_head THEN 1.00 ELSE 1.50 END - total_share)::DECIMAL(17, 2) AS spare_share
FROM (SELECT fio, coalesce(sum(share), 0)::DECIMAL(16, 2) AS total_share,
             fio IN (SELECT head_fio FROM departments) AS is_head
      FROM employees LEFT JOIN employment USING (fio)
      GROUP BY fio)
