SELECT login_name, fio, dept_name, dept_no, share, position, descriptor,
       CASE count(*) WHEN 2 THEN 'both' ELSE min(way) END AS seen_by
FROM (SELECT *, 'head' AS way FROM {{rls_employment_head}} h
      UNION ALL
      SELECT *, 'employee' FROM {{rls_employment_employee}} e)
WHERE login_name <> 'hr_owner'
GROUP BY ALL
UNION ALL
SELECT 'hr_owner', *, 'owner' FROM employment
