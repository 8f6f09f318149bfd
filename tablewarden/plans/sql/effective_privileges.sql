SELECT DISTINCT login_name, object_name, privilege, column_name
FROM (SELECT login_name, unnest([login_name, role_name, 'PUBLIC']) AS grantee FROM role_members)
JOIN {{standing_grants}} g USING (grantee)
