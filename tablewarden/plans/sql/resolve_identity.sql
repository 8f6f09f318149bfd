SELECT login_name, fio, fio IS NOT NULL AS is_mapped
FROM (SELECT login_name FROM role_members
      UNION SELECT session_login FROM write_requests
      UNION SELECT current_login FROM write_requests
      UNION SELECT username FROM audit_log)
LEFT JOIN auth_user USING (login_name)
