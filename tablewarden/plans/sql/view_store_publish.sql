SELECT login_name, 'v_employment_self' AS view_name, * EXCLUDE (login_name) FROM {{rls_employment_employee}} v
UNION ALL BY NAME SELECT *, 'v_departments_for_head' AS view_name FROM {{rls_departments_head}} v
UNION ALL BY NAME SELECT *, 'v_employees_self' AS view_name FROM {{rls_employees_self}} v
UNION ALL BY NAME SELECT *, 'v_departments_for_employee' AS view_name FROM {{rls_departments_employee}} v
UNION ALL BY NAME SELECT *, 'v_employment_head_edit' AS view_name FROM {{rls_employment_head}} v
UNION ALL BY NAME
SELECT DISTINCT login_name, fio, 'v_employees_for_head' AS view_name FROM {{rls_employment_head}} v
