WITH single AS (SELECT * FROM {{single_grants}} s WHERE object_name = 'v_employment_head_edit'),
requests AS (SELECT DISTINCT * FROM write_requests),
routes AS (
    SELECT seq, action, requested_on, unnest([current_login, role_name, 'PUBLIC']) AS grantee
    FROM requests LEFT JOIN role_members ON login_name = current_login
), held AS (
    SELECT w.seq, bool_or(g.column_name IS NULL) AS whole, list(g.column_name) AS names
    FROM routes w
    JOIN single g ON g.grantee = w.grantee AND g.privilege = w.action AND g.issued_on <= w.requested_on
    WHERE g.effect = 'grant' AND NOT EXISTS (
        SELECT 1 FROM single r
        WHERE r.effect = 'revoke' AND r.seq > g.seq AND r.issued_on <= w.requested_on AND r.grantee = g.grantee
          AND r.privilege = g.privilege AND (r.column_name IS NULL OR r.column_name = g.column_name))
    GROUP BY w.seq
)
SELECT seq, current_login, action,
       coalesce(action IN ('insert', 'update', 'delete') AND whole
                OR action = 'update' AND len(set_columns) > 0 AND list_count(set_columns) = len(set_columns)
                   AND list_has_all(names, set_columns), false) AS allowed
FROM requests LEFT JOIN held USING (seq)
