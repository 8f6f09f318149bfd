-- The grants that no later revoke has cancelled.
WITH single AS {{single_grants}}
SELECT DISTINCT grantee, object_name, privilege, coalesce(column_name, '*') AS column_name
FROM single g
WHERE effect = 'grant' AND NOT EXISTS (
    SELECT 1 FROM single r
    WHERE r.effect = 'revoke' AND r.seq > g.seq AND r.grantee = g.grantee AND r.privilege = g.privilege
      AND r.object_name = g.object_name AND (r.column_name IS NULL OR r.column_name = g.column_name))
