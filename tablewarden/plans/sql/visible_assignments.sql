-- Each login's assignments under both policies.
SELECT * FROM {{rls_employment_head}} h
UNION
SELECT * FROM {{rls_employment_employee}} e
