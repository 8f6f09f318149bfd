WITH named AS (SELECT fio FROM person_requests WHERE action = 'delete' AND fio IS NOT NULL)
SELECT fio, login_name, fio IN (SELECT fio FROM named) AS delete_refused
FROM employees LEFT JOIN auth_user USING (fio)
WHERE fio NOT IN (SELECT fio FROM named INTERSECT SELECT fio FROM {{unassigned_people}} u)
