-- The logins that have a person and the head role.
SELECT login_name, fio AS person
FROM auth_user
WHERE login_name IN (SELECT login_name FROM role_members WHERE role_name = 'role_head')
