-- The privileges of the chief and the service login, who need not be members of any role.
SELECT * FROM {{effective_privileges}} p WHERE login_name IN ('hq_chief', 'svc_sync')
UNION
SELECT login_name, object_name, privilege, column_name
FROM (VALUES ('hq_chief'), ('svc_sync')) AS logins(login_name)
JOIN {{standing_grants}} g ON grantee IN (login_name, 'PUBLIC')
