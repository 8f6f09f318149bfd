WITH held AS (
    SELECT DISTINCT login_name, privilege, column_name, grantee,
           EXISTS (SELECT 1 FROM write_requests r
                   WHERE r.current_login = login_name AND r.action = privilege
                     AND (column_name = '*' OR r.action = 'update' AND list_contains(r.set_columns, column_name))) AS used
    FROM (SELECT login_name, unnest([login_name, role_name, 'PUBLIC']) AS grantee FROM role_members)
    JOIN {{standing_grants}} g USING (grantee)
    WHERE object_name = 'v_employment_head_edit' AND privilege <> 'select'
)
SELECT login_name, privilege, column_name, grantee,
       NOT bool_or(used) OVER (PARTITION BY grantee, privilege, column_name) AS revocable
FROM held
QUALIFY NOT used
